SELECT
    date_trunc('hour', order_time) AS hour_start,
    count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM streamed
WHERE msg_time < hour_start + INTERVAL 3 HOUR
    AND hour_start + INTERVAL 3 HOUR <= (SELECT max(msg_time) FROM order_messages)
GROUP BY ALL
