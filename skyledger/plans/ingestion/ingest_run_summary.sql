-- uses: answered_requests
SELECT run_id, count(*) AS names_listed, count(*) FILTER (NOT known) AS unknown_names,
       count(*) FILTER (good) AS good_requests,
       count(*) FILTER (known AND NOT good) AS failed_requests,
       coalesce(list(city ORDER BY list_pos) FILTER (known AND NOT good), []) AS failed_cities,
       coalesce(sum(hours_received) FILTER (good), 0)::BIGINT AS rows_received,
       coalesce(sum(hours_kept) FILTER (good), 0)::BIGINT AS rows_kept,
       coalesce(sum(hours_kept) FILTER (good AND NOT dry_run), 0)::BIGINT AS rows_loaded,
       (NOT bool_or(good))::INT AS exit_code
FROM answered_requests
GROUP BY run_id
