-- uses: weekly_channel_metrics
SELECT brand, channel, metric, list(value ORDER BY week) AS trend, count(value)::INT AS weeks_with_data
FROM (SELECT *, unnest([-4, -3, -2, -1]) AS week FROM brand_channels)
LEFT JOIN weekly_channel_metrics USING (brand, channel, metric, week)
GROUP BY ALL
