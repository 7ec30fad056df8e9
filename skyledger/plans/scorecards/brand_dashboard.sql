-- uses: this_week, focus_highlight, data_freshness
SELECT brand, brand_name, count(w.channel) AS channels, count(*) FILTER (status = 'On track') AS on_track,
       count(*) FILTER (status = 'Watch') AS watch, count(*) FILTER (status = 'Underperforming') AS underperforming,
       coalesce(list(w.channel ORDER BY w.channel) FILTER (w.channel IS NOT NULL AND value IS NULL), [])
           AS no_data_channels,
       f.channel AS focus_channel, f.wow_pct AS focus_wow_pct, max(data_as_of) AS data_as_of
FROM brands
LEFT JOIN (FROM this_week JOIN data_freshness USING (brand, channel)) w USING (brand)
LEFT JOIN focus_highlight f USING (brand)
GROUP BY ALL
