-- uses: distinct_plays, identified_songs
-- DuckDB lowers letter by letter, so the final sigma and the dotted capital I are seen to first.
WITH played AS (SELECT song, artist, count(*) AS plays FROM distinct_plays GROUP BY ALL),
spellings AS (
    SELECT written, trim(regexp_replace(lower(replace(
        regexp_replace(nfc_normalize(written), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
    )), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS plain
    FROM (
        SELECT unnest([song, artist]) AS written FROM played
        UNION SELECT unnest([title, artist_name]) FROM identified_songs
    )
), listed AS (
    SELECT identified_songs.*, [t.plain, a.plain] AS plain
    FROM identified_songs JOIN spellings t ON title = t.written JOIN spellings a ON artist_name = a.written
)
SELECT song, artist, plays,
    CASE WHEN song = title AND artist = artist_name THEN 'exact'
        WHEN song_id IS NOT NULL THEN 'normalized' ELSE 'none' END AS match_kind,
    song_id, artist_id
FROM played JOIN spellings t ON song = t.written JOIN spellings a ON artist = a.written
LEFT JOIN listed ON listed.plain = [t.plain, a.plain]
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY match_kind, song_id, artist_id) = 1
