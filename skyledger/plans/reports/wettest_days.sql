-- uses: rainy_days
SELECT city, date, total_rain_mm, rainy_hours AS rainy_hours_count,
       row_number() OVER (ORDER BY total_rain_mm DESC, city, date)::INT AS place
FROM rainy_days
QUALIFY place <= 10
