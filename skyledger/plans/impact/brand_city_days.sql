-- uses: latest_pulls
SELECT brand, city, report_date, sum(conversions)::BIGINT AS conversions, sum(spend)::DECIMAL(28, 2) AS spend
FROM latest_pulls
GROUP BY ALL
