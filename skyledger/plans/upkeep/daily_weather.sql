-- uses: current_readings
SELECT city, date, count(*) AS hours,
       round(sum(temperature) * 10 / count(temperature)) / 10 + 0 AS avg_temp_c,
       round(min(temperature), 1)::DOUBLE AS min_temp_c, round(max(temperature), 1)::DOUBLE AS max_temp_c,
       round(sum(rain), 1)::DOUBLE AS total_rain_mm, count(*) FILTER (precipitation_mm > 0) AS rainy_hours,
       max(run_date) AS last_run_date
FROM current_readings
GROUP BY ALL
