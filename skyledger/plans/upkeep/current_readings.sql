-- uses: dedupe_hourly
SELECT *, (hour_ts AT TIME ZONE 'UTC')::DATE AS day, day::VARCHAR AS date,
       temperature_c::DECIMAL(18, 6) AS temperature, precipitation_mm::DECIMAL(18, 6) AS rain,
       CASE WHEN temperature_c BETWEEN -90 AND 60 THEN temperature END AS plausible_temperature,
       CASE WHEN precipitation_mm >= 0 THEN rain END AS plausible_rain
FROM dedupe_hourly
