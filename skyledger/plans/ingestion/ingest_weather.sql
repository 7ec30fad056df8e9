-- uses: answered_requests, described_hours
SELECT h.* EXCLUDE (response_id, pos) REPLACE (a.city AS city)
FROM answered_requests a JOIN described_hours h USING (response_id)
WHERE good AND NOT dry_run
