-- uses: latest_pulls
SELECT brand, channel, period, count(DISTINCT report_date)::INT AS days, count(DISTINCT campaign_id) AS campaigns,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend)::DECIMAL(28, 2) AS spend,
       sum(conversions)::BIGINT AS conversions, sum(sends)::BIGINT AS sends, sum(opens)::BIGINT AS opens,
       sum(sessions)::BIGINT AS sessions, sum(spend) / nullif(sum(conversions), 0) AS cost_per_conversion
FROM (
    SELECT *, unnest([strftime(report_date, '%Y-%m'), year(report_date) || '-Q' || quarter(report_date)]) AS period
    FROM (FROM latest_pulls UNION ALL SELECT * REPLACE ('(all)' AS channel) FROM latest_pulls)
)
GROUP BY ALL
