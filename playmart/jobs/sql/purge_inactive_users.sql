-- uses: loaded = personal_tables, activity_log = retained_log, purged = personal_tables
SELECT table_name, loaded.row_count AS rows_before, purged.row_count AS rows_after,
    loaded.users - purged.users AS users_removed
FROM loaded JOIN purged USING (table_name)
