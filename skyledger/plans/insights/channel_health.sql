-- uses: weekly_channel_metrics
SELECT w.brand, w.channel, w.week, w.value, avg(p.value) AS baseline, count(p.value)::INT AS baseline_weeks,
       100 * (w.value - baseline) / nullif(baseline, 0) AS gap_pct,
       CASE WHEN round(gap_pct, 6) > 10 THEN 'above' WHEN round(gap_pct, 6) < -10 THEN 'below'
            WHEN gap_pct IS NOT NULL THEN 'at' END AS health
FROM weekly_channel_metrics w
LEFT JOIN weekly_channel_metrics p ON p.brand = w.brand AND p.channel = w.channel AND w.week - p.week BETWEEN 1 AND 4
WHERE w.value IS NOT NULL
GROUP BY w.brand, w.channel, w.week, w.value
