-- uses: brand_city_days, current_readings
SELECT brand, city, (report_date - day)::INT AS lag_days, count(*) AS pairs,
       CASE WHEN min(rain) < max(rain) AND min(conversions) < max(conversions)
            THEN corr(rain, conversions) END AS correlation
FROM brand_city_days
JOIN (SELECT city, day, sum(plausible_rain) AS rain FROM current_readings GROUP BY ALL) USING (city)
WHERE report_date - day BETWEEN 0 AND 3 AND rain IS NOT NULL AND conversions IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 7
