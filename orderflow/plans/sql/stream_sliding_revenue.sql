SELECT
    time_bucket(INTERVAL 15 MINUTE, order_time) - to_minutes(earlier) AS window_start,
    count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue,
    max(total_amount) AS max_amount
FROM (SELECT order_time, total_amount, unnest([0, 15, 30, 45]) AS earlier FROM streamed)
WHERE order_time IS NOT NULL
GROUP BY ALL
