-- uses: dedupe_hourly
SELECT * EXCLUDE (copies) FROM dedupe_hourly
