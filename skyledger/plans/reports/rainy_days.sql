-- uses: derive_hourly_fields
SELECT city, date, round(sum(precipitation_mm::DECIMAL(18, 6)), 2)::DOUBLE AS total_rain_mm,
       count(*) FILTER (is_raining) AS rainy_hours
FROM derive_hourly_fields
GROUP BY ALL
HAVING total_rain_mm > 0
