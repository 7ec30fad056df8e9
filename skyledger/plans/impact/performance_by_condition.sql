-- uses: latest_pulls, dominant_daily_condition
SELECT coalesce(sector, 'unknown') AS sector, channel, weather_description, count(*) AS campaign_days,
       count(DISTINCT brand) AS brand_count, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(spend)::DECIMAL(28, 2) AS spend, 100 * sum(conversions) / nullif(sum(clicks), 0) AS conversion_pct
FROM latest_pulls f
JOIN dominant_daily_condition d ON f.city = d.city AND report_date = d.date::DATE
LEFT JOIN brands USING (brand)
WHERE clicks IS NOT NULL AND conversions IS NOT NULL
GROUP BY ALL
