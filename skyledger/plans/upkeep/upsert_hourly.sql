-- uses: dedupe_hourly, flatten_hourly
WITH sides AS (
    SELECT * EXCLUDE (copies), false AS incoming FROM dedupe_hourly
    UNION ALL BY NAME
    SELECT f.* EXCLUDE (response_id, pos), true AS incoming
    FROM flatten_hourly f JOIN weather_responses USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY f.city, hour_ts ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (incoming), CASE count(*) OVER (PARTITION BY city, hour_ts)
    WHEN 1 THEN if(incoming, 'inserted', 'untouched')
    ELSE if(incoming, 'updated', 'stale')
END AS action
FROM sides
QUALIFY row_number() OVER (PARTITION BY city, hour_ts ORDER BY run_date DESC, incoming DESC) = 1
