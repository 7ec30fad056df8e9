SELECT run_id, list_pos, listed.city, registry.city IS NOT NULL AS known, latitude, longitude,
       coalesce(start_date, (run_day - 6)::VARCHAR) AS start_date,
       coalesce(end_date, run_day::VARCHAR) AS end_date
FROM (
    SELECT *, (started_at AT TIME ZONE 'UTC')::DATE AS run_day,
           unnest(range(len(entries)))::INT AS list_pos,
           regexp_replace(unnest(entries), '^[\s\v\pZ\x85\x1c-\x1f]+|[\s\v\pZ\x85\x1c-\x1f]+$', '', 'g') AS city
    FROM (SELECT *, string_split(coalesce(cities, 'Orvanthe,Port Kessavil,Dunmarrow'), ',') AS entries FROM ingest_runs)
) listed
LEFT JOIN city_registry registry ON listed.city = registry.city
