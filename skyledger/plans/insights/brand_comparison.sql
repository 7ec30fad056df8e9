-- uses: wow_status
SELECT brand, channel, week, metric, wow_pct,
       dense_rank() OVER (PARTITION BY channel, metric, week ORDER BY round(wow_pct, 6) DESC)::INT AS brand_rank,
       count(*) OVER (PARTITION BY channel, metric, week) AS peers
FROM wow_status
WHERE wow_pct IS NOT NULL
