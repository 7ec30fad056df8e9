-- uses: current_readings
WITH anchors AS (
    SELECT city, epoch_us(hour_ts) // 3600000000 AS hour, temperature_c, temperature::DECIMAL(28, 6) AS exact
    FROM current_readings
    WHERE epoch_us(hour_ts) % 3600000000 = 0 AND plausible_temperature IS NOT NULL
), series AS (
    SELECT city, unnest(generate_series(min(hour), max(hour))) AS hour FROM anchors GROUP BY city
)
SELECT s.city, to_timestamp(s.hour * 3600) AS hour_ts,
       CASE WHEN a.hour = b.hour THEN a.temperature_c
            WHEN b.hour - a.hour <= 6
                THEN (a.exact * (b.hour - s.hour) + b.exact * (s.hour - a.hour)) / (b.hour - a.hour)
       END AS temperature_c,
       CASE WHEN a.hour = b.hour THEN 'observed' WHEN b.hour - a.hour <= 6 THEN 'interpolated'
            ELSE 'missing' END AS source
FROM series s
ASOF JOIN anchors a ON s.city = a.city AND s.hour >= a.hour
ASOF JOIN anchors b ON s.city = b.city AND s.hour <= b.hour
