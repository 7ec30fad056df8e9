-- uses: response_documents
WITH members AS (
    SELECT fetch_date, bodies, variable, json_extract(hourly, '$."' || variable || '"') AS member
    FROM (
        SELECT *, unnest(json_keys(hourly)) AS variable
        FROM (
            SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, json_extract(document, '$.hourly') AS hourly,
                   count(*) OVER (PARTITION BY fetch_date) AS bodies
            FROM response_documents
            WHERE json_type(document, '$.hourly') = 'OBJECT'
        )
    )
)
SELECT fetch_date, variable, count(*) AS responses, 100 * count(*) / bodies AS share_pct,
       count(*) FILTER (json_type(member) IS DISTINCT FROM 'ARRAY') AS not_array,
       coalesce(sum(json_array_length(member)), 0)::BIGINT AS elements,
       coalesce(sum(len([1 FOR kind IN json_type(member, '$[*]') IF kind = 'NULL'])), 0)::BIGINT AS null_elements,
       variable IN ('time', 'temperature_2m', 'apparent_temperature', 'relative_humidity_2m',
                    'precipitation', 'windspeed_10m', 'weathercode') AS expected,
       min(fetch_date) OVER (PARTITION BY variable) AS first_seen
FROM members
GROUP BY fetch_date, variable, bodies
