-- uses: readings_per_load
WITH loads AS (
    SELECT city, hour_ts, ((hour_ts AT TIME ZONE 'UTC')::DATE - run_date::DATE)::INT AS lead_days,
           CASE WHEN temperature_c BETWEEN -90 AND 60 THEN temperature_c::DECIMAL(18, 6) END AS temperature,
           coalesce(precipitation_mm > 0, false) AS raining,
           run_date = max(run_date) OVER (PARTITION BY city, hour_ts) AS latest
    FROM readings_per_load
)
SELECT city, f.lead_days, count(*) AS pairs,
       sum(f.temperature - o.temperature) / count(*) AS bias_c,
       sum(abs(f.temperature - o.temperature)) / count(*) AS mae_c,
       count(*) FILTER (o.raining AND NOT f.raining) AS rain_missed,
       count(*) FILTER (f.raining AND NOT o.raining) AS rain_false_alarms
FROM loads f JOIN loads o USING (city, hour_ts)
WHERE o.latest AND o.lead_days < 0 AND f.lead_days >= 0 AND f.temperature + o.temperature IS NOT NULL
GROUP BY ALL
