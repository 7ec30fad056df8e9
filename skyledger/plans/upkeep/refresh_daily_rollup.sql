-- uses: daily_weather
SELECT city, date, hours, rainy_hours, avg_temp_c, total_rain_mm, last_run_date FROM daily_weather
