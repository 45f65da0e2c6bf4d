WITH items AS (
    SELECT session_id, item_in_session AS item, min(ts) AS resumed_at FROM activity_log
    WHERE session_id IS NOT NULL AND item_in_session >= 0 GROUP BY ALL
)
SELECT session_id, lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) + 1 AS first_missing,
    item - 1 AS last_missing, (item - first_missing)::BIGINT AS missing_items, resumed_at
FROM items QUALIFY missing_items > 0
