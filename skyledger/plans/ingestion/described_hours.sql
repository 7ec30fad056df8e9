-- uses: flatten_hourly, weather_labels, wind_bands
SELECT f.* EXCLUDE (run_date),
       coalesce(label, 'Unknown') AS weather_description,
       round_even((feels_like_c - temperature_c) * 100, 0) / 100 AS thermal_discomfort_delta,
       hour(hour_ts AT TIME ZONE 'UTC') AS hour_of_day,
       strftime(hour_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       coalesce(precipitation_mm > 0, false) AS is_raining,
       coalesce(band, 'nan') AS wind_category,
       run_date
FROM flatten_hourly f
LEFT JOIN weather_labels USING (weather_code)
LEFT JOIN wind_bands ON windspeed_kmh > above AND windspeed_kmh <= up_to
