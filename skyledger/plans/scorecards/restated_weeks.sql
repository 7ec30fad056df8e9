-- uses: metric_terms, weekly_channel_metrics
WITH shown AS (
    SELECT brand, channel, week, sum(above) / coalesce(max(unit), nullif(sum(below), 0)) AS shown_value
    FROM (
        FROM metric_terms
        WHERE week < 0 AND pulled_at AT TIME ZONE 'UTC' <= DATE '2026-05-26' + 7 * (week + 1) + INTERVAL 8 HOUR
        QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY pulled_at DESC) = 1
    )
    GROUP BY ALL
)
SELECT brand, channel, week, shown_value, value AS current_value,
       CASE WHEN shown_value IS NULL THEN 'arrived_late' WHEN value IS NULL THEN 'withdrawn' ELSE 'restated' END AS kind
FROM shown FULL JOIN weekly_channel_metrics USING (brand, channel, week)
WHERE round(shown_value, 6) IS DISTINCT FROM round(value, 6)
