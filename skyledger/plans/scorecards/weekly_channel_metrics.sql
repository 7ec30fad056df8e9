-- uses: pulled_terms
SELECT brand, channel, week, DATE '2026-05-26' + 7 * week AS week_start, metric,
       sum(above) / coalesce(max(unit), nullif(sum(below), 0)) AS value, count(DISTINCT report_date)::INT AS days
FROM pulled_terms
GROUP BY ALL
