-- uses: current_readings
SELECT city, hour_ts, temperature_c, usual::DOUBLE AS usual_c, (temperature - usual)::DOUBLE AS deviation_c, peers
FROM (
    SELECT *, median(temperature::DECIMAL(18, 7)) OVER alike AS usual, count(*) OVER alike AS peers
    FROM current_readings
    WHERE temperature IS NOT NULL
    WINDOW alike AS (PARTITION BY city, hour(hour_ts AT TIME ZONE 'UTC'))
)
WHERE peers >= 7 AND abs(temperature - usual) > 12
