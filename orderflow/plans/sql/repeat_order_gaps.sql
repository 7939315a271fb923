SELECT
    doc_id,
    user_id,
    row_number() OVER by_time AS order_no,
    lag(doc_id) OVER by_time AS previous_doc_id,
    date_sub('second', lag(order_time) OVER by_time, order_time) AS gap_seconds
FROM history
WHERE user_id IS NOT NULL AND order_time IS NOT NULL
WINDOW by_time AS (PARTITION BY user_id ORDER BY order_time, doc_id)
