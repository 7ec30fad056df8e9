-- uses: uploaded_weeks
SELECT * EXCLUDE (last_day) FROM uploaded_weeks
