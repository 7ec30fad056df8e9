SELECT *, strftime(hour_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date FROM hourly_readings WHERE date >= '2026-05-21'
