-- uses: row_count_report, key_audit
SELECT table_name, row_count,
    CASE WHEN table_name NOT LIKE 'staging%' THEN row_count
        - (SELECT coalesce(sum(k.row_count - 1), 0) FROM key_audit k WHERE k.table_name = t.table_name)
    END::BIGINT AS distinct_keys
FROM row_count_report t
