-- uses: daily_weather
SELECT * EXCLUDE (last_run_date) FROM daily_weather
