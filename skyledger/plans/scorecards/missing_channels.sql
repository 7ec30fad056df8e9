-- uses: latest_pulls
SELECT brand, channel, count(metric) > 0 AS expected, count(DISTINCT report_date)::INT AS days_with_data,
       days_with_data > 0 AS has_data, CASE WHEN NOT has_data THEN 'No data this week' END AS note
FROM brand_channels FULL JOIN (FROM latest_pulls WHERE week = -1 AND has_figures) USING (brand, channel)
GROUP BY brand, channel
