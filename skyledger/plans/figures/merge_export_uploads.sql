-- uses: validate_exports
SELECT brand, channel, campaign, report_date, city, impressions, clicks, spend, conversions, sends, opens, sessions,
       file_id, line_no, count(*) OVER (PARTITION BY brand, channel, campaign, report_date) AS versions
FROM validate_exports JOIN export_files USING (file_id)
WHERE error IS NULL
QUALIFY row_number() OVER (
    PARTITION BY brand, channel, campaign, report_date ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
) = 1
