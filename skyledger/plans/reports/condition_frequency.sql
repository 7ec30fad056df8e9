-- uses: weather_labels
SELECT *, row_number() OVER (PARTITION BY city ORDER BY hour_count DESC, weather_description)::INT AS place
FROM (
    SELECT city, coalesce(label, 'Unknown') AS weather_description, count(*) AS hour_count
    FROM hourly_readings LEFT JOIN weather_labels USING (weather_code)
    GROUP BY ALL
)
