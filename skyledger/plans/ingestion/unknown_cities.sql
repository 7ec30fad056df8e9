-- uses: plan_requests
SELECT *, (
    SELECT city FROM city_registry
    WHERE CASE WHEN abs(length(city) - length(name)) <= 1 THEN list_bool_or([
        lower(city)[:i] = lower(name)[:i] AND list_has_any(
            [lower(city)[i + 1:], lower(city)[i + 2:]], [lower(name)[i + 1:], lower(name)[i + 2:]]
        )
        FOR i IN range(length(name) + 1)
    ]) END
    ORDER BY lower(city) <> lower(name), city
    LIMIT 1
) AS suggestion
FROM (
    SELECT city AS name, count(*) AS times_listed, count(DISTINCT run_id) AS runs, max(started_at) AS last_listed_at
    FROM plan_requests JOIN ingest_runs USING (run_id)
    WHERE NOT known
    GROUP BY ALL
)
