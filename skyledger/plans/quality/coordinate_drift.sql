SELECT p.*,
       CASE WHEN abs(p.latitude) <= 90 AND abs(r.latitude) <= 90 AND abs(p.longitude) <= 180 AND abs(r.longitude) <= 180
            THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(r.latitude - p.latitude) / 2) ** 2
                + cos(radians(p.latitude)) * cos(radians(r.latitude))
                    * sin(radians(r.longitude - p.longitude) / 2) ** 2)))
       END AS distance_km,
       CASE WHEN distance_km IS NULL THEN 'unchecked' WHEN distance_km > 25 THEN 'far' ELSE 'near' END AS verdict
FROM (
    SELECT city, latitude, longitude, count(*) AS row_count, max(run_date) AS last_run_date
    FROM hourly_readings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
) p
LEFT JOIN city_registry r USING (city)
