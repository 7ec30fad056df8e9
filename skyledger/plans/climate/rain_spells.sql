-- uses: current_readings
SELECT city, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS hours,
       sum(precipitation_mm) AS total_rain_mm, max(precipitation_mm) AS peak_mm
FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY city ORDER BY hour_ts) AS spell
    FROM (
        SELECT *, lag(precipitation_mm) OVER hours > 0
               AND lag(hour_ts) OVER hours = hour_ts - INTERVAL 1 HOUR AS continues
        FROM current_readings
        WINDOW hours AS (PARTITION BY city ORDER BY hour_ts)
    )
)
WHERE precipitation_mm > 0
GROUP BY city, spell
