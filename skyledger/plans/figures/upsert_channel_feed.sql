SELECT *, min(pulled_at) OVER day AS first_pulled_at, count(DISTINCT pulled_at) OVER day AS pulls
FROM channel_feed
WINDOW day AS (PARTITION BY campaign_id, report_date)
QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY pulled_at DESC) = 1
