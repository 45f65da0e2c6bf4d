-- uses: facts, delivered_facts
SELECT *, false AS added FROM facts
UNION ALL
SELECT *, true FROM (SELECT * FROM delivered_facts EXCEPT SELECT * FROM facts)
