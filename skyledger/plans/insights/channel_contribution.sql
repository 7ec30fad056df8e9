-- uses: latest_pulls
SELECT brand, channel, now AS conversions, before AS prior_conversions,
       coalesce(now, 0) - coalesce(before, 0) AS change,
       100 * now / nullif(sum(now) OVER (PARTITION BY brand), 0) AS share_pct,
       100 * before / nullif(sum(before) OVER (PARTITION BY brand), 0) AS prior_share_pct,
       spend, spend / nullif(now, 0) AS cost_per_conversion
FROM (
    SELECT brand, channel, (sum(conversions) FILTER (week = -1))::BIGINT AS now,
           (sum(conversions) FILTER (week = -2))::BIGINT AS before,
           (sum(spend) FILTER (week = -1))::DECIMAL(28, 2) AS spend
    FROM latest_pulls
    GROUP BY ALL
)
WHERE coalesce(now, before) IS NOT NULL
