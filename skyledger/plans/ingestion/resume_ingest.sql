-- uses: answered_requests
SELECT run_id, list_pos, city,
       CASE WHEN response_id IS NULL THEN 'pending' WHEN good THEN 'loaded' ELSE 'failed' END AS state,
       hours_kept AS stored_rows
FROM answered_requests
WHERE known AND NOT dry_run
