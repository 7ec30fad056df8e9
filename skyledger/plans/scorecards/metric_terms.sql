-- uses: merge_export_uploads
-- Every pull and every counted upload line, with what it adds above and below the line of its channel's metric.
SELECT *, floor((report_date - DATE '2026-05-26') / 7)::INT AS week,
       CASE metric WHEN 'ctr' THEN 100 * clicks WHEN 'open_rate' THEN 100 * opens WHEN 'cpc' THEN spend
           WHEN 'impressions' THEN impressions WHEN 'clicks' THEN clicks WHEN 'spend' THEN spend
           WHEN 'conversions' THEN conversions WHEN 'sends' THEN sends WHEN 'opens' THEN opens
           WHEN 'sessions' THEN sessions END AS above,
       CASE metric WHEN 'ctr' THEN impressions WHEN 'open_rate' THEN sends WHEN 'cpc' THEN clicks END AS below,
       CASE WHEN metric NOT IN ('ctr', 'open_rate', 'cpc') THEN 1 END AS unit
FROM (FROM channel_feed UNION ALL BY NAME FROM merge_export_uploads)
LEFT JOIN brand_channels USING (brand, channel)
