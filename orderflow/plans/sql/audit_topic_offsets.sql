SELECT
    msg_partition,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    min(msg_time) AS first_time,
    max(msg_time) AS last_time,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes
FROM (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM order_messages
)
GROUP BY msg_partition
