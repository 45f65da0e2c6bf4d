-- uses: raw_records
SELECT file_path, line_no, v['artist'] AS artist, v['auth'] AS auth, v['first_name'] AS first_name,
    v['gender'] AS gender, v['item_in_session']::INT AS item_in_session, v['last_name'] AS last_name,
    v['length']::DOUBLE AS length, v['level'] AS level, v['location'] AS location,
    v['method'] AS method, v['page'] AS page, v['registration']::BIGINT AS registration,
    v['session_id']::BIGINT AS session_id, v['song'] AS song, v['status']::INT AS status,
    epoch_ms(v['ts']::BIGINT) AS ts, v['user_agent'] AS user_agent, v['user_id']::BIGINT AS user_id,
    bad_columns
FROM raw_records
WHERE dataset = 'log'
