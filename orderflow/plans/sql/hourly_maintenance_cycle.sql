WITH at_run AS (
    SELECT order_time, archived, total_amount FROM live
    UNION ALL
    SELECT order_time, NULL, total_amount FROM streamed WHERE msg_time < '2025-05-04'
)
SELECT
    order_time::DATE AS order_date,
    archived,
    count(*) AS doc_count,
    coalesce(sum(total_amount), 0) AS total_value
FROM (
    SELECT
        order_time,
        CASE WHEN bool_or(order_time < '2025-05-03') OVER ()
            THEN coalesce(order_time < '2025-05-03', false) ELSE archived END AS archived,
        total_amount
    FROM at_run
    UNION ALL
    SELECT order_time, NULL, total_amount FROM streamed WHERE msg_time >= '2025-05-04'
)
GROUP BY ALL
