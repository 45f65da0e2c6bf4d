-- uses: known = best_songs, song_catalog = load_staging_songs, delivered = best_songs
WITH changed AS (FROM delivered EXCEPT FROM known)
SELECT *, IF(song_id IN (SELECT song_id FROM known), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM known ANTI JOIN changed USING (song_id)
