-- uses: metric_terms
FROM metric_terms
WHERE pulled_at IS NOT NULL AND week < 0
QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY pulled_at DESC) = 1 AND metric IS NOT NULL
