-- uses: described_hours
SELECT * EXCLUDE (response_id, pos) FROM described_hours
