-- uses: response_documents, response_hours
SELECT response_id, city, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN lengths[1]::BIGINT END AS hours_received
FROM (
    SELECT *, CASE
        WHEN transport_error = 'timeout' THEN 'timeout'
        WHEN transport_error IS NOT NULL THEN 'network'
        WHEN http_status >= 400 THEN 'http'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(document, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
        WHEN list_count(lengths) < 7 THEN 'missing_array'
        WHEN list_unique(lengths) > 1 THEN 'unequal_lengths'
        WHEN response_id IN (SELECT response_id FROM response_hours WHERE code_text IS NOT NULL AND numbers[6] IS NULL)
            THEN 'bad_code'
        WHEN NOT list_has_all(json_keys(document), ['latitude', 'longitude']) THEN 'no_coordinate'
    END AS reason
    FROM (
        SELECT *, [
            CASE WHEN json_type(document, '$.hourly.' || name) = 'ARRAY'
                 THEN json_array_length(document, '$.hourly.' || name) END
            FOR name IN ['time', 'temperature_2m', 'apparent_temperature', 'relative_humidity_2m',
                         'precipitation', 'windspeed_10m', 'weathercode']
        ] AS lengths
        FROM response_documents
    )
)
