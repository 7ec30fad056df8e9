-- uses: response_documents
-- Every array position of every body that has a usable time, with the values beside it.
SELECT response_id, pos, hour_ts, texts[6] AS code_text,
       [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(text AS DOUBLE))
             THEN TRY_CAST(text AS DOUBLE) END FOR text IN texts] AS numbers
FROM (
    SELECT *, TRY_CAST(time[:16] || coalesce(nullif(regexp_extract(time[17:], '^:\d\d'), ''), ':00')
                       || coalesce(nullif(regexp_extract(time[17:], '[+-].*'), ''), 'Z') AS TIMESTAMPTZ) AS hour_ts
    FROM (
        SELECT response_id, unnest(range(len(arrays[1])))::INT AS pos, unnest(arrays[1]) AS time,
               [unnest(arrays[2]), unnest(arrays[3]), unnest(arrays[4]), unnest(arrays[5]), unnest(arrays[6]),
                unnest(arrays[7]), latitude, longitude] AS texts
        FROM (
            SELECT *, document ->> 'latitude' AS latitude, document ->> 'longitude' AS longitude, [
                json_extract_string(document, '$.hourly.time[*]'),
                json_extract_string(document, '$.hourly.temperature_2m[*]'),
                json_extract_string(document, '$.hourly.apparent_temperature[*]'),
                json_extract_string(document, '$.hourly.relative_humidity_2m[*]'),
                json_extract_string(document, '$.hourly.precipitation[*]'),
                json_extract_string(document, '$.hourly.windspeed_10m[*]'),
                json_extract_string(document, '$.hourly.weathercode[*]')
            ] AS arrays
            FROM response_documents
        )
    )
    WHERE regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d\d:[0-5]\d)?')
)
WHERE hour_ts IS NOT NULL
