SELECT
    date_trunc('hour', msg_time) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (seconds IS NULL) AS undated_count,
    count(*) FILTER (seconds < 0) AS early_count,
    count(*) FILTER (seconds > 3600) AS late_count,
    median(seconds) AS median_lag,
    max(seconds) AS max_lag
FROM (SELECT msg_time, (epoch_us(msg_time) - epoch_us(order_time)) / 1e6 AS seconds FROM streamed)
GROUP BY ALL
