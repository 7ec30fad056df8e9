-- uses: latest_pulls
SELECT brand, channel, max(report_date) AS data_as_of, max(pulled_at) AS last_pulled_at,
       (DATE '2026-05-25' - data_as_of)::INT AS days_behind, DATE '2026-06-02' AS next_refresh,
       data_as_of IS NULL OR days_behind > 0 AS is_stale
FROM brand_channels LEFT JOIN (FROM latest_pulls WHERE week < 0 AND has_figures) USING (brand, channel)
GROUP BY brand, channel
