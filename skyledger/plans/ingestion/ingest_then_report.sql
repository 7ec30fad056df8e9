-- uses: derive_hourly_fields, ingest_weather
SELECT city, date,
       round(sum(temperature_c::DECIMAL(18, 6)) * 10 / count(temperature_c)) / 10 + 0 AS avg_temp_c,
       round(min(temperature_c)::DECIMAL(18, 6), 1)::DOUBLE AS min_temp_c,
       round(max(temperature_c)::DECIMAL(18, 6), 1)::DOUBLE AS max_temp_c,
       round(sum(precipitation_mm::DECIMAL(18, 6)), 1)::DOUBLE AS total_rain_mm,
       count(*) FILTER (is_raining) AS rainy_hours
FROM (FROM derive_hourly_fields UNION ALL BY NAME FROM ingest_weather)
WHERE date >= '2026-05-21'
GROUP BY city, date
