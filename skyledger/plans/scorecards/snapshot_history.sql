-- uses: metric_terms
WITH refreshes AS (
    SELECT unnest(['2026-05-05', '2026-05-12', '2026-05-19', '2026-05-26'])::DATE AS refresh_date
), seen AS (
    SELECT refresh_date, brand, channel, report_date >= refresh_date - 7 AS latest,
           sum(above) / coalesce(max(unit), nullif(sum(below), 0)) AS figure
    FROM (
        FROM refreshes JOIN metric_terms ON report_date BETWEEN refresh_date - 14 AND refresh_date - 1
        WHERE pulled_at AT TIME ZONE 'UTC' <= refresh_date + INTERVAL 8 HOUR
        QUALIFY row_number() OVER (PARTITION BY refresh_date, campaign_id, report_date ORDER BY pulled_at DESC) = 1
    )
    GROUP BY ALL
)
SELECT refresh_date, brand, channel,
       max(figure) FILTER (latest) AS value, max(figure) FILTER (NOT latest) AS prior_value,
       100 * (value - prior_value) / nullif(prior_value, 0) AS wow_pct,
       CASE WHEN round(wow_pct, 6) > 10 THEN 'On track' WHEN round(wow_pct, 6) < -10 THEN 'Underperforming'
            WHEN wow_pct IS NOT NULL THEN 'Watch' END AS status
FROM (SELECT *, unnest((SELECT list(refresh_date) FROM refreshes)) AS refresh_date FROM brand_channels)
LEFT JOIN seen USING (refresh_date, brand, channel)
GROUP BY refresh_date, brand, channel
