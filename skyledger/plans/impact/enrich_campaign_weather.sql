-- uses: latest_pulls, current_readings
SELECT campaign_id, report_date, brand, channel, f.city, spend, conversions, count(hour_ts) AS weather_hours,
       round(sum(plausible_temperature) * 10 / count(plausible_temperature)) / 10 + 0 AS avg_temp_c,
       round(sum(plausible_rain), 1)::DOUBLE AS total_rain_mm,
       CASE WHEN count(hour_ts) > 0 THEN count(*) FILTER (precipitation_mm > 0) END AS rainy_hours
FROM latest_pulls f LEFT JOIN current_readings r ON f.city = r.city AND report_date = day
GROUP BY ALL
