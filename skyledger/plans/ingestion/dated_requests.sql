-- uses: plan_requests
-- The known requests whose dates are real, fully written and in order.
SELECT run_id, list_pos, city, TRY_CAST(start_date AS DATE) AS first_day, TRY_CAST(end_date AS DATE) AS last_day
FROM plan_requests
WHERE known AND first_day::VARCHAR = start_date AND last_day::VARCHAR = end_date AND first_day <= last_day
