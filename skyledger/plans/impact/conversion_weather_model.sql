-- uses: latest_pulls, current_readings
WITH deviations AS (
    SELECT brand, campaign_id, rainy - avg(rainy) OVER campaign AS r, warmth - avg(warmth) OVER campaign AS w,
           conversions - avg(conversions) OVER campaign AS c
    FROM latest_pulls
    JOIN (
        SELECT city, day AS report_date, bool_or(precipitation_mm > 0)::INT AS rainy, avg(temperature) AS warmth
        FROM current_readings
        WHERE rain IS NOT NULL AND plausible_temperature IS NOT NULL
        GROUP BY ALL
    ) USING (city, report_date)
    WHERE conversions IS NOT NULL
    WINDOW campaign AS (PARTITION BY brand, campaign_id)
)
SELECT brand, observations, campaigns, (ww * rc - rw * wc) / determinant AS rain_effect,
       (rr * wc - rw * rc) / determinant AS warmth_effect
FROM (
    SELECT brand, count(*) AS observations, count(DISTINCT campaign_id) AS campaigns,
           sum(r * r) AS rr, sum(r * w) AS rw, sum(w * w) AS ww, sum(r * c) AS rc, sum(w * c) AS wc,
           CASE WHEN rr * ww - rw * rw > 1e-9 THEN rr * ww - rw * rw END AS determinant
    FROM deviations
    GROUP BY brand
)
WHERE observations >= 20
