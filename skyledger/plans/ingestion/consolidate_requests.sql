-- uses: dated_requests
SELECT city, min(day) AS start_date, max(day) AS end_date, count(DISTINCT (run_id, list_pos)) AS requests,
       count(*) - count(DISTINCT day) AS days_saved
FROM (
    SELECT *, day - (dense_rank() OVER (PARTITION BY city ORDER BY day))::INT AS stretch
    FROM (
        SELECT run_id, list_pos, city, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM dated_requests JOIN ingest_runs USING (run_id)
        WHERE NOT dry_run
    )
)
GROUP BY city, stretch
