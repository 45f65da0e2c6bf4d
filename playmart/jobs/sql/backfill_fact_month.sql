-- uses: all_facts = facts, activity_log = punctual_log, punctual_facts = facts
WITH rebuilt AS (
    FROM all_facts WHERE strftime(start_time, '%Y-%m') = '2024-12'
    UNION ALL
    FROM punctual_facts WHERE strftime(start_time, '%Y-%m') <> '2024-12'
)
SELECT play_date, coalesce(facts_before, 0) AS facts_before, facts_after
FROM (SELECT start_time::DATE AS play_date, count(*) AS facts_after FROM rebuilt GROUP BY ALL)
LEFT JOIN (SELECT start_time::DATE AS play_date, count(*) AS facts_before FROM punctual_facts GROUP BY ALL)
    USING (play_date)
