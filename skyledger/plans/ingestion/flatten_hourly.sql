-- uses: validate_responses, response_hours
SELECT response_id, pos, hour_ts, r.city, numbers[7] AS latitude, numbers[8] AS longitude,
       numbers[1] AS temperature_c, numbers[2] AS feels_like_c, numbers[3] AS humidity_pct,
       numbers[4] AS precipitation_mm, numbers[5] AS windspeed_kmh,
       coalesce(trunc(numbers[6]), -1)::BIGINT AS weather_code,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS run_date
FROM response_hours JOIN validate_responses USING (response_id) JOIN weather_responses r USING (response_id)
WHERE accepted
