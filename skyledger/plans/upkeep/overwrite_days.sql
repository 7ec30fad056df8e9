-- uses: flatten_hourly
WITH refetched AS (
    SELECT f.* EXCLUDE (response_id, pos), strftime(hour_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date
    FROM flatten_hourly f JOIN weather_responses USING (response_id)
    QUALIFY rank() OVER (PARTITION BY f.city, date ORDER BY fetched_at DESC, response_id DESC) = 1
)
FROM (SELECT *, strftime(hour_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date FROM hourly_readings)
ANTI JOIN refetched USING (city, date)
UNION ALL BY NAME
FROM refetched
