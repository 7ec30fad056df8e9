-- uses: this_week
SELECT brand, channel, metric, value, prior_value, wow_pct, coalesce(alert_drop_pct, 10) AS threshold_pct
FROM this_week LEFT JOIN brands USING (brand)
WHERE round(wow_pct, 6) < -threshold_pct
