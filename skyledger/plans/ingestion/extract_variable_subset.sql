-- uses: response_documents, response_hours
SELECT response_id, pos, unnest(['temperature_2m', 'relative_humidity_2m']) AS variable, city, hour_ts,
       unnest([numbers[1], numbers[3]]) AS value
FROM response_hours JOIN response_documents USING (response_id)
WHERE transport_error IS NULL AND coalesce(http_status, 0) < 400
  AND json_array_length(document, '$.hourly.time') = json_array_length(document, '$.hourly.temperature_2m')
  AND json_array_length(document, '$.hourly.time') = json_array_length(document, '$.hourly.relative_humidity_2m')
