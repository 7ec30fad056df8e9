SELECT min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
       count(DISTINCT city) AS cities, count(DISTINCT run_id) AS runs
FROM (
    SELECT *, count(*) FILTER (quiet >= INTERVAL 60 SECOND) OVER (ORDER BY fetched_at) AS incident
    FROM (
        SELECT fetched_at, city, run_id, fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) AS quiet
        FROM weather_responses
        WHERE transport_error IS NOT NULL OR http_status >= 400
    )
)
GROUP BY incident
