-- uses: answered_requests, dated_requests, described_hours
SELECT run_id, list_pos, city, asked::INT AS hours_asked, (asked - covered)::INT AS hours_missing,
       (hours_kept - covered)::INT AS surplus_rows
FROM (
    SELECT run_id, list_pos, a.city, hours_kept, 24 * (last_day - first_day + 1) AS asked,
           count(DISTINCT (date, hour_of_day)) FILTER (date::DATE BETWEEN first_day AND last_day) AS covered
    FROM answered_requests a
    JOIN dated_requests USING (run_id, list_pos)
    LEFT JOIN described_hours USING (response_id)
    WHERE good
    GROUP BY ALL
)
