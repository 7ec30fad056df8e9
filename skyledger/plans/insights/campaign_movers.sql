-- uses: pulled_terms, this_week
WITH portions AS (
    SELECT brand, channel, campaign_id, metric, week,
           coalesce(sum(above), 0) / coalesce(unit, sum(sum(below)) OVER (PARTITION BY brand, channel, week)) AS portion
    FROM pulled_terms SEMI JOIN (FROM this_week WHERE value + prior_value IS NOT NULL) USING (brand, channel)
    WHERE week >= -2
    GROUP BY brand, channel, campaign_id, metric, week, unit
)
SELECT *,
    row_number() OVER (PARTITION BY brand, channel ORDER BY abs(round(contribution, 6)) DESC, campaign_id)::INT AS place
FROM (
    SELECT brand, channel, campaign_id, metric, sum(if(week = -1, portion, -portion)) AS contribution
    FROM portions
    GROUP BY ALL
)
QUALIFY place <= 3
