-- uses: derive_hourly_fields
SELECT *,
       round(1000 * hour_count / sum(hour_count) OVER (PARTITION BY city)) / 10 AS pct_of_hours,
       row_number() OVER (PARTITION BY city ORDER BY hour_count DESC, wind_category)::INT AS place
FROM (SELECT city, wind_category, count(*) AS hour_count FROM derive_hourly_fields GROUP BY ALL)
