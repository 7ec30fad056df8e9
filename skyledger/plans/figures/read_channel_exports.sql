-- uses: upload_lines
SELECT file_id, line_no, brand, channel, well_formed, cells[1] AS date, cells[2] AS campaign, cells[3] AS city,
       cells[4] AS impressions, cells[5] AS clicks, cells[6] AS spend, cells[7] AS conversions,
       cells[8] AS sends, cells[9] AS opens, cells[10] AS sessions
FROM (
    SELECT file_id, l.line_no, split_part(l.file_path, '/', 2) AS brand,
           split_part(l.file_path, '/', 3)[:-5] AS channel,
           l.closed AND len(l.fields) = len(header) AS well_formed,
           CASE WHEN well_formed THEN [
               nullif(l.fields[list_position(header, name)], '')
               FOR name IN ['date', 'campaign', 'city', 'impressions', 'clicks', 'spend', 'conversions', 'sends',
                   'opens', 'sessions']
           ] END AS cells
    FROM upload_lines l
    JOIN (SELECT file_id, [lower(name) FOR name IN fields] AS header
          FROM upload_lines WHERE line_no = 1) USING (file_id)
    WHERE l.line_no > 1 AND l.line <> '' AND regexp_full_match(l.file_path, 'data/[^/]+/[^/]+\.csv')
)
