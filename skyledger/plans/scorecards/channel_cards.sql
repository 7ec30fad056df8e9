-- uses: this_week
SELECT brand, channel, value,
       CASE WHEN metric IN ('ctr', 'open_rate') THEN round(value::DECIMAL(28, 10), 1) || '%'
            WHEN metric IN ('cpc', 'spend') THEN format('{:,.2f}', round(value::DECIMAL(28, 10), 2)::DOUBLE)
            ELSE format('{:,}', value::BIGINT) END AS value_text,
       CASE WHEN value IS NOT NULL THEN
           CASE metric WHEN 'ctr' THEN 'Click-through rate' WHEN 'open_rate' THEN 'Open rate'
               WHEN 'cpc' THEN 'Cost per click' WHEN 'spend' THEN 'Spend this week'
               WHEN 'impressions' THEN 'Impressions' WHEN 'sessions' THEN 'Sessions from organic' ELSE metric END
       END AS label,
       wow_pct,
       CASE WHEN round(gain_pct, 6) > 0 THEN 'up' WHEN round(gain_pct, 6) < -10 THEN 'down'
            WHEN gain_pct IS NOT NULL THEN 'flat' END AS direction,
       CASE direction WHEN 'up' THEN '▲' WHEN 'down' THEN '▼' WHEN 'flat' THEN '●' END AS arrow,
       CASE direction WHEN 'up' THEN 'green' WHEN 'down' THEN 'red' WHEN 'flat' THEN 'amber' ELSE 'grey' END AS colour,
       status,
       CASE WHEN value IS NULL THEN 'No data this week' END AS note
FROM this_week
