SELECT run_date, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value < low OR value > high) AS implausible_count,
       count(DISTINCT city) FILTER (value IS NULL OR value < low OR value > high) AS cities_affected,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT run_date, city,
           unnest(['temperature_c', 'feels_like_c', 'humidity_pct', 'precipitation_mm', 'windspeed_kmh']) AS measure,
           unnest([temperature_c, feels_like_c, humidity_pct, precipitation_mm, windspeed_kmh]) AS value,
           unnest([-90, -90, 0, 0, 0]) AS low, unnest([60, 60, 100, NULL, NULL]) AS high
    FROM hourly_readings
)
GROUP BY ALL
