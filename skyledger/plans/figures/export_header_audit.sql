-- uses: upload_lines
SELECT file_id, file_path,
       CASE WHEN stray THEN 'stray' WHEN names IS NULL THEN 'empty'
            WHEN NOT list_has_all(names, ['date', 'campaign']) THEN 'no_key'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN NOT list_has_all(known, names) THEN 'unknown_column'
            ELSE 'standard' END AS verdict,
       list_sort([name FOR name IN list_distinct(names) IF NOT list_contains(known, name)]) AS unknown_columns,
       CASE WHEN names IS NOT NULL
            THEN list_sort([name FOR name IN known IF NOT list_contains(names, name)]) END AS absent_columns
FROM (
    SELECT f.*, NOT regexp_full_match(f.file_path, 'data/[^/]+/[^/]+\.csv') AS stray,
           CASE WHEN NOT stray AND line <> '' THEN [lower(name) FOR name IN fields] END AS names,
           ['date', 'campaign', 'city', 'impressions', 'clicks', 'spend', 'conversions', 'sends', 'opens',
               'sessions'] AS known
    FROM export_files f LEFT JOIN upload_lines l ON f.file_id = l.file_id AND line_no = 1
)
