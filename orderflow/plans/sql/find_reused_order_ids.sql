SELECT
    order_id,
    count(DISTINCT (user_id, order_time)) AS order_count,
    count(*) AS doc_count,
    min(order_time) AS first_time,
    max(order_time) AS last_time
FROM history
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY order_id
HAVING order_count > 1
