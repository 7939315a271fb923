SELECT
    msg_partition,
    count(*) FILTER (msg_time >= '2025-05-02') AS streamed_count,
    count(*) FILTER (msg_time < '2025-05-02') AS backfilled_count,
    coalesce(sum(total_amount), 0) AS total_value
FROM streamed
GROUP BY ALL
