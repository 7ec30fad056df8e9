SELECT run_date, count(city) AS row_count, count(DISTINCT city) AS cities, count(city) = 0 AS alert
FROM (
    SELECT unnest(generate_series(first_day, DATE '2026-05-28', INTERVAL 1 DAY))::DATE::VARCHAR AS run_date
    FROM (SELECT least(min(run_date), '2026-05-28')::DATE AS first_day FROM hourly_readings)
)
LEFT JOIN hourly_readings USING (run_date)
GROUP BY run_date
