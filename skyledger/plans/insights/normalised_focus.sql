-- uses: wow_status
SELECT brand, channel, wow_pct, usual_pct, spread_pct, (wow_pct - usual_pct) / spread_pct AS z
FROM wow_status
JOIN (
    SELECT brand, channel, avg(wow_pct) AS usual_pct, stddev_samp(wow_pct) AS spread_pct
    FROM wow_status
    WHERE week < -1
    GROUP BY ALL
    HAVING count(wow_pct) >= 3
) USING (brand, channel)
WHERE week = -1 AND wow_pct IS NOT NULL AND spread_pct > 0.000001
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY abs(round(z, 6)) DESC, channel) = 1
