-- uses: load_rejects, activity_log = load_staging_events, song_catalog = load_staging_songs
-- uses: row_count_report, not_null_violations, key_audit
SELECT table_name, row_count,
    (SELECT coalesce(sum(v.row_count), 0) FROM not_null_violations v WHERE v.table_name = t.table_name)::BIGINT
    + (SELECT count(*) FROM load_rejects WHERE t.table_name = IF(dataset = 'log', 'staging_events', 'staging_songs'))
        AS rejected_count,
    CASE WHEN table_name NOT LIKE 'staging%' THEN row_count
        - (SELECT coalesce(sum(k.row_count - 1), 0) FROM key_audit k WHERE k.table_name = t.table_name)
    END::BIGINT AS distinct_keys
FROM row_count_report t
