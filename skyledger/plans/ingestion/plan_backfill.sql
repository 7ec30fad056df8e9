WITH present AS (
    SELECT city, (hour_ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT hour(hour_ts AT TIME ZONE 'UTC')) AS hours
    FROM hourly_readings
    GROUP BY ALL
), expected AS (
    SELECT city, unnest(generate_series(first_day, DATE '2026-05-25', INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT city, coalesce(min(day), DATE '2026-05-19') AS first_day
        FROM city_registry LEFT JOIN present USING (city)
        GROUP BY city
    )
), incomplete AS (
    SELECT city, day, 24 - coalesce(hours, 0) AS absent,
           day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS stretch
    FROM expected LEFT JOIN present USING (city, day)
    WHERE absent > 0
)
SELECT city, min(day) AS start_date, max(day) AS end_date, sum(absent)::BIGINT AS missing_hours
FROM (SELECT *, (day - min(day) OVER (PARTITION BY city, stretch)) // 7 AS piece FROM incomplete)
GROUP BY city, stretch, piece
