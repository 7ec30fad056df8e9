-- uses: weekly_channel_metrics
SELECT w.brand, w.channel, w.week, w.metric, w.value, p.value AS prior_value,
       100 * (w.value - p.value) / nullif(p.value, 0) AS wow_pct,
       CASE WHEN round(wow_pct, 6) > 10 THEN 'On track' WHEN round(wow_pct, 6) < -10 THEN 'Underperforming'
            WHEN wow_pct IS NOT NULL THEN 'Watch' END AS status
FROM weekly_channel_metrics w
LEFT JOIN weekly_channel_metrics p ON p.brand = w.brand AND p.channel = w.channel AND p.week = w.week - 1
