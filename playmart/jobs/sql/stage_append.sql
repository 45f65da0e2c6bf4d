-- uses: load_staging_events
SELECT * EXCLUDE (log_day) FROM activity_log UNION ALL SELECT * FROM load_staging_events
