-- uses: activity_log = load_staging_events, facts
SELECT * FROM facts
