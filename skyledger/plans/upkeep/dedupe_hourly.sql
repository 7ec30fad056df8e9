SELECT *, count(*) OVER (PARTITION BY city, hour_ts) AS copies
FROM hourly_readings
QUALIFY row_number() OVER (
    PARTITION BY city, hour_ts
    ORDER BY run_date DESC, latitude DESC, longitude DESC, temperature_c DESC, feels_like_c DESC,
             humidity_pct DESC, precipitation_mm DESC, windspeed_kmh DESC, weather_code DESC
) = 1
