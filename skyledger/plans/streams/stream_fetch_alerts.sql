SELECT to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS responses,
       count(*) FILTER (transport_error = 'timeout') AS timeouts,
       count(*) FILTER (transport_error <> 'timeout') AS network_errors,
       count(*) FILTER (transport_error IS NULL AND http_status >= 400) AS http_errors,
       100 * (timeouts + network_errors + http_errors) / responses AS error_pct, error_pct > 0 AS alert
FROM weather_responses
GROUP BY window_start
