-- Every line of every upload, with its fields unquoted and trimmed.
SELECT *, len(regexp_extract_all(line, '"')) % 2 = 0 AS closed, [
    trim(if(starts_with(trim(field), '"'), replace(regexp_replace(trim(field), '^"|"$', '', 'g'), '""', '"'), field))
    FOR field IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)
] AS fields
FROM (
    SELECT file_id, file_path, unnest(range(len(lines)))::INT + 1 AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM export_files)
)
