-- uses: wow_status
SELECT brand, channel, week, wow_pct, coalesce(alert_drop_pct, 10) AS threshold_pct
FROM wow_status LEFT JOIN brands USING (brand)
WHERE round(wow_pct, 6) < -threshold_pct
