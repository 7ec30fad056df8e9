-- uses: answered_requests
SELECT a.run_id, a.list_pos, started_at, a.city,
       CASE WHEN NOT known THEN 'unknown_city' ELSE coalesce(reason, 'no_response') END AS reason, response_id, body
FROM answered_requests a JOIN ingest_runs USING (run_id) LEFT JOIN weather_responses USING (response_id)
WHERE NOT good
