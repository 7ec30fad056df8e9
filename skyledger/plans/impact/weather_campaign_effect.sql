-- uses: brand_city_days, current_readings
SELECT brand, count(*) FILTER (rainy) AS rainy_days, count(*) FILTER (NOT rainy) AS dry_days,
       avg(conversions) FILTER (rainy) AS rainy_avg, avg(conversions) FILTER (NOT rainy) AS dry_avg,
       100 * (rainy_avg - dry_avg) / nullif(dry_avg, 0) AS lift_pct,
       avg(spend) FILTER (rainy) AS rainy_spend, avg(spend) FILTER (NOT rainy) AS dry_spend
FROM brand_city_days
JOIN (SELECT city, day AS report_date, bool_or(precipitation_mm > 0) AS rainy FROM current_readings GROUP BY ALL)
    USING (city, report_date)
WHERE rainy IS NOT NULL AND conversions IS NOT NULL
GROUP BY brand
