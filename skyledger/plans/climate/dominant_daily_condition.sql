-- uses: current_readings, weather_labels
SELECT city, date, weather_code, coalesce(label, 'Unknown') AS weather_description, hours,
       sum(hours) OVER (PARTITION BY city, date)::BIGINT AS coded_hours
FROM (SELECT city, date, weather_code, count(*) AS hours FROM current_readings WHERE weather_code <> -1 GROUP BY ALL)
LEFT JOIN weather_labels USING (weather_code)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY hours DESC, weather_code DESC) = 1
