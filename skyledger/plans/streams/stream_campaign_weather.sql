-- uses: brand_city_days, daily_weather
SELECT b.*, hours AS weather_hours, rainy_hours
FROM brand_city_days b JOIN daily_weather w ON b.city = w.city AND report_date = w.date::DATE
