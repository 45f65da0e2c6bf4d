-- uses: star_join
SELECT first_name, last_name, count(*) AS plays, first_name || ' ' || last_name AS "user"
FROM star_join
GROUP BY ALL
