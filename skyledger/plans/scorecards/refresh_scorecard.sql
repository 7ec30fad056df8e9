-- uses: uploaded_weeks
SELECT brand, channel, metric, now AS value, before AS prior_value, wow_pct,
       CASE WHEN round(wow_pct, 6) > 10 THEN 'On track' WHEN round(wow_pct, 6) < -10 THEN 'Underperforming'
            WHEN wow_pct IS NOT NULL THEN 'Watch' END AS status,
       wow_pct IS NOT NULL AND row_number() OVER (PARTITION BY brand ORDER BY abs(round(wow_pct, 6)) DESC, channel) = 1
           AS is_focus,
       data_as_of, CASE WHEN now IS NULL THEN 'No data this week' END AS note
FROM (
    SELECT brand, channel, metric, max(value) FILTER (week = -1) AS now, max(value) FILTER (week = -2) AS before,
           100 * (now - before) / nullif(before, 0) AS wow_pct, max(last_day) AS data_as_of
    FROM brand_channels LEFT JOIN uploaded_weeks USING (brand, channel, metric)
    GROUP BY brand, channel, metric
)
