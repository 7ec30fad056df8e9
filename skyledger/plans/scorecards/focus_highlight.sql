-- uses: this_week
SELECT brand, channel, metric, wow_pct,
       channel || if(round(wow_pct, 6) < 0, ' is the one to watch (-', ' is your standout this week (+')
           || round(abs(round(wow_pct, 6)))::BIGINT || '% ' || metric || ')' AS sentence
FROM this_week
WHERE wow_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY abs(round(wow_pct, 6)) DESC, channel) = 1
