-- uses: dim_users
SELECT user_id, first_name || ' ' || last_name AS "user" FROM dim_users
