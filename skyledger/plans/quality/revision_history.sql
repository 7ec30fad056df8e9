-- uses: readings_per_load
SELECT city, hour_ts, (row_number() OVER versions)::INT AS version, run_date::DATE AS valid_from,
       lead(run_date::DATE) OVER versions AS valid_to, * EXCLUDE (city, hour_ts, run_date, observed)
FROM (
    SELECT *, [temperature_c, feels_like_c, humidity_pct, precipitation_mm, windspeed_kmh, weather_code] AS observed
    FROM readings_per_load
    QUALIFY observed IS DISTINCT FROM lag(observed) OVER (PARTITION BY city, hour_ts ORDER BY run_date)
)
WINDOW versions AS (PARTITION BY city, hour_ts ORDER BY run_date)
