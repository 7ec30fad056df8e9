-- uses: current_readings
SELECT DISTINCT city, date, count(*) OVER recent AS hours_7d,
       avg(plausible_temperature) OVER recent AS avg_temp_7d_c,
       (sum(plausible_rain) OVER recent)::DOUBLE AS rain_7d_mm,
       avg(plausible_temperature) OVER recent - avg(plausible_temperature) OVER earlier AS temp_change_c
FROM current_readings
WINDOW recent AS (PARTITION BY city ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY city ORDER BY day RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)
