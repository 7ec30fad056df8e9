-- uses: described_hours
FROM described_hours
