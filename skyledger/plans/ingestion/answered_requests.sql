-- uses: plan_requests, validate_responses, flatten_hourly
SELECT run_id, list_pos, p.city, known, dry_run, response_id, reason, hours_received,
       known AND coalesce(accepted, false) AS good,
       (SELECT count(*) FROM flatten_hourly f WHERE f.response_id = r.response_id) AS hours_kept
FROM plan_requests p
JOIN ingest_runs USING (run_id)
LEFT JOIN weather_responses r USING (run_id, list_pos)
LEFT JOIN validate_responses USING (response_id)
