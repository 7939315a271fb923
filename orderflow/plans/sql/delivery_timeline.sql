SELECT date_trunc('hour', order_time) AS hour_start, status, count(*) AS order_count
FROM live
WHERE order_time IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
ORDER BY ALL
