-- uses: user_candidates
SELECT * FROM user_candidates WHERE first_name IS NOT NULL
