SELECT
    user_id,
    min(order_time) AS first_time,
    max(order_time) AS last_time,
    count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY order_time) AS visit
    FROM (
        SELECT user_id, order_time, total_amount, order_time - INTERVAL 30 MINUTE
            > lag(order_time) OVER (PARTITION BY user_id ORDER BY order_time) AS after_pause
        FROM streamed
        WHERE user_id IS NOT NULL AND order_time IS NOT NULL
    )
)
GROUP BY user_id, visit
