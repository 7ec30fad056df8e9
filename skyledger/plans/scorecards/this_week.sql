-- uses: wow_status
SELECT c.*, value, prior_value, wow_pct, status, if(lower_is_better, 0 - wow_pct, wow_pct) AS gain_pct
FROM brand_channels c LEFT JOIN (FROM wow_status WHERE week = -1) USING (brand, channel)
