-- uses: activity_log = load_staging_events, song_catalog = load_staging_songs
-- uses: staged_tables, row_count_report, answer_questions
SELECT 'columns' AS section, step AS place, table_name AS label, column_count AS amount FROM staged_tables
UNION ALL
SELECT 'rows', step, table_name, row_count FROM staged_tables JOIN row_count_report USING (table_name)
UNION ALL
SELECT * FROM answer_questions
