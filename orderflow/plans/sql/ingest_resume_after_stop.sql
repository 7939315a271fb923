SELECT
    CASE WHEN msg_time < '2025-05-04' THEN 1 ELSE 2 END AS run_no,
    msg_partition,
    count(*) AS doc_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(total_amount), 0) AS total_value
FROM streamed
GROUP BY ALL
