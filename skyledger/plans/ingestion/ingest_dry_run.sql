-- uses: answered_requests, described_hours
SELECT run_id, list_pos, pos, count(*) OVER (PARTITION BY run_id) AS total_rows,
       h.* EXCLUDE (response_id, pos) REPLACE (a.city AS city)
FROM answered_requests a JOIN described_hours h USING (response_id)
WHERE good AND dry_run
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY list_pos, pos) <= 10
