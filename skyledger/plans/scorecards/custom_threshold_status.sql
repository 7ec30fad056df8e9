-- uses: this_week
SELECT *, CASE WHEN round(gain_pct, 6) > upper_pct THEN 'On track'
               WHEN round(gain_pct, 6) < lower_pct THEN 'Underperforming'
               WHEN gain_pct IS NOT NULL THEN 'Watch' END AS status
FROM (
    SELECT brand, channel, gain_pct, coalesce(upper_pct, 10) AS upper_pct, coalesce(lower_pct, -10) AS lower_pct
    FROM this_week LEFT JOIN brands USING (brand)
)
