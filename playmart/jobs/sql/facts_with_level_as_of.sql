-- uses: facts, user_level_history
SELECT f.*, v.version, v.level AS level_as_of, v.valid_from, v.valid_to
FROM facts f LEFT JOIN user_level_history v
    ON v.user_id = f.user_id AND v.valid_from <= f.start_time
    AND (v.valid_to IS NULL OR f.start_time < v.valid_to)
