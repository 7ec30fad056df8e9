-- uses: current_readings
SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_rain_mm DESC, date)::INT AS place
FROM (
    SELECT city, date, round(sum(rain), 2)::DOUBLE AS total_rain_mm,
           count(*) FILTER (precipitation_mm > 0) AS rainy_hours
    FROM current_readings
    GROUP BY ALL
)
WHERE total_rain_mm > 0
QUALIFY place <= 3
