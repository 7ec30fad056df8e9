SELECT * EXCLUDE (latitude, longitude)
FROM hourly_readings
QUALIFY row_number() OVER (
    PARTITION BY city, hour_ts, run_date
    ORDER BY latitude DESC, longitude DESC, temperature_c DESC, feels_like_c DESC, humidity_pct DESC,
             precipitation_mm DESC, windspeed_kmh DESC, weather_code DESC
) = 1
