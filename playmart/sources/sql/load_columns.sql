-- Every column that is loaded from JSON: its dataset, path, type and width.
SELECT 'log' AS dataset, column_name, regexp_replace(json_path, '\[''(.*)''\]', '."\1"') AS path, type, width
FROM log_paths JOIN (VALUES
    (1, 'artist', 'text', 250), (2, 'auth', 'text', 12), (3, 'first_name', 'text', 50),
    (4, 'gender', 'text', 1), (5, 'item_in_session', 'int', NULL), (6, 'last_name', 'text', 50),
    (7, 'length', 'double', NULL), (8, 'level', 'text', 4), (9, 'location', 'text', 250),
    (10, 'method', 'text', 5), (11, 'page', 'text', 10), (12, 'registration', 'bigint', NULL),
    (13, 'session_id', 'bigint', NULL), (14, 'song', 'text', 250), (15, 'status', 'int', NULL),
    (16, 'ts', 'time', NULL), (17, 'user_agent', 'text', 500), (18, 'user_id', 'bigint', NULL)
) AS declared(path_no, column_name, type, width) USING (path_no)
UNION ALL
SELECT 'song', column_name, '$.' || column_name, type, width
FROM (VALUES
    ('num_songs', 'int', NULL), ('artist_id', 'text', 20), ('artist_latitude', 'double', NULL),
    ('artist_longitude', 'double', NULL), ('artist_location', 'text', 250),
    ('artist_name', 'text', 250), ('song_id', 'text', 20), ('title', 'text', 250),
    ('duration', 'double', NULL), ('year', 'int', NULL)
) AS declared(column_name, type, width)
UNION ALL
VALUES ('nested', 'page', '$.page', 'text', 10), ('nested', 'context_page', '$.context.page', 'text', 10),
    ('nested', 'volume', '$.context.volume', 'int', NULL), ('nested', 'first_tag', '$.tags[0]', 'text', 10)
