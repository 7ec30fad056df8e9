-- uses: flatten_hourly, response_documents
FROM hourly_readings
UNION ALL BY NAME
SELECT f.* EXCLUDE (response_id, pos),
       CASE WHEN regexp_full_match(cover, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(cover AS DOUBLE))
            THEN TRY_CAST(cover AS DOUBLE) END AS cloud_cover_pct
FROM flatten_hourly f
LEFT JOIN (
    SELECT response_id, unnest(range(len(covers))) AS pos, unnest(covers) AS cover
    FROM (SELECT *, json_extract_string(document, '$.hourly.cloudcover[*]') AS covers FROM response_documents)
) USING (response_id, pos)
