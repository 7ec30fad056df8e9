SELECT *, floor((report_date - DATE '2026-05-26') / 7)::INT AS week,
       coalesce(impressions, clicks, spend, conversions, sends, opens, sessions) IS NOT NULL AS has_figures
FROM channel_feed
QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY pulled_at DESC) = 1
