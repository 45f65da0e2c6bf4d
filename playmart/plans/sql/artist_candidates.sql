-- uses: project_rename
SELECT DISTINCT * FROM project_rename WHERE artist_id IS NOT NULL
