-- uses: current_readings
SELECT city, stored_rows, distinct_hours, stored_rows - distinct_rows AS exact_repeats, conflicting_hours,
       stored_rain_mm, current_rain_mm
FROM (
    SELECT city, count(*) AS stored_rows, count(DISTINCT r) AS distinct_rows,
           round(sum(precipitation_mm::DECIMAL(18, 6)), 2)::DOUBLE AS stored_rain_mm
    FROM hourly_readings r
    GROUP BY city
)
JOIN (
    SELECT city, count(*) AS distinct_hours, round(sum(rain), 2)::DOUBLE AS current_rain_mm
    FROM current_readings
    GROUP BY city
) USING (city)
JOIN (
    SELECT city, count(*) FILTER (variants > 1) AS conflicting_hours
    FROM (
        SELECT city, hour_ts, count(*) AS variants
        FROM (SELECT DISTINCT * EXCLUDE (latitude, longitude, run_date) FROM hourly_readings)
        GROUP BY ALL
    )
    GROUP BY city
) USING (city)
