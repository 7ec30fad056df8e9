FROM hourly_readings
WHERE (hour_ts AT TIME ZONE 'UTC')::DATE <= run_date::DATE
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY hour_ts DESC, run_date DESC, latitude DESC, longitude DESC, temperature_c DESC, feels_like_c DESC,
             humidity_pct DESC, precipitation_mm DESC, windspeed_kmh DESC, weather_code DESC
) = 1
