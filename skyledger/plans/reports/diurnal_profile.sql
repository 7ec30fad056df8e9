-- uses: derive_hourly_fields
SELECT city, hour_of_day,
       round(sum(temperature_c::DECIMAL(18, 6)) * 10 / count(temperature_c)) / 10 + 0 AS avg_temp_c,
       round(sum(thermal_discomfort_delta::DECIMAL(18, 6)) * 100 / count(thermal_discomfort_delta)) / 100 + 0
           AS avg_feels_like_delta
FROM derive_hourly_fields
GROUP BY ALL
