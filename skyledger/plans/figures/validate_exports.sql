-- uses: read_channel_exports
WITH judged AS (
    SELECT *, [impressions, clicks, conversions, sends, opens, sessions] AS counts, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN date IS NULL OR campaign IS NULL THEN 'missing_key'
        WHEN length(date) <> 10 OR TRY_CAST(date AS DATE)::VARCHAR IS DISTINCT FROM date THEN 'bad_date'
        WHEN NOT list_bool_and([regexp_full_match(n, '-?[0-9]{1,12}') FOR n IN counts])
          OR NOT regexp_full_match(spend, '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'bad_number'
        WHEN list_min(TRY_CAST(counts || [spend] AS DOUBLE[])) < 0 THEN 'negative'
    END AS error
    FROM read_channel_exports
)
SELECT file_id, line_no, brand, channel, error FROM judged WHERE error IS NOT NULL
UNION ALL BY NAME
SELECT file_id, line_no, brand, channel, date::DATE AS report_date, campaign, city,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, spend::DECIMAL(18, 2) AS spend,
       conversions::BIGINT AS conversions, sends::BIGINT AS sends, opens::BIGINT AS opens, sessions::BIGINT AS sessions
FROM judged
WHERE error IS NULL
