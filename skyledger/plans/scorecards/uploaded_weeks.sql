-- uses: metric_terms
SELECT brand, channel, week, metric, sum(above) / coalesce(max(unit), nullif(sum(below), 0)) AS value,
       count(*) AS lines, max(uploaded_at) AS last_uploaded_at, max(report_date) AS last_day
FROM metric_terms JOIN export_files USING (file_id)
WHERE week < 0 AND metric IS NOT NULL
GROUP BY ALL
