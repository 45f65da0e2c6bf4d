-- uses: raw_records
SELECT file_path, v['num_songs']::INT AS num_songs, v['artist_id'] AS artist_id,
    v['artist_latitude']::DOUBLE AS artist_latitude, v['artist_longitude']::DOUBLE AS artist_longitude,
    v['artist_location'] AS artist_location, v['artist_name'] AS artist_name, v['song_id'] AS song_id,
    v['title'] AS title, v['duration']::DOUBLE AS duration, v['year']::INT AS year
FROM raw_records
WHERE dataset = 'song' AND bad_columns IS NULL
