-- uses: merge_export_uploads, latest_pulls
SELECT brand, channel, floor((report_date - DATE '2026-05-26') / 7)::INT AS week, measure,
       (sum(figure) FILTER (file_id IS NOT NULL))::DECIMAL(28, 2) AS export_total,
       (sum(figure) FILTER (file_id IS NULL))::DECIMAL(28, 2) AS feed_total,
       (export_total - feed_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN feed_total IS NULL THEN 'export_only' WHEN export_total IS NULL THEN 'feed_only'
            WHEN difference = 0 THEN 'match' ELSE 'differs' END AS verdict
FROM (FROM merge_export_uploads UNION ALL BY NAME SELECT * EXCLUDE (week) FROM latest_pulls)
UNPIVOT (figure FOR measure IN (impressions, clicks, spend, conversions, sends, opens, sessions))
WHERE report_date BETWEEN '2026-05-12' AND '2026-05-25'
GROUP BY brand, channel, week, measure
