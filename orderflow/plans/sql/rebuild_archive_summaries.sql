SELECT
    concat_ws('-', 'rebuilt', order_date) AS summary_id,
    count(*) AS total_orders,
    sum(total_amount) AS total_value,
    avg(total_amount) AS avg_value,
    min(total_amount) AS min_value,
    max(total_amount) AS max_value,
    DATE '2025-04-30' AS archive_date
FROM (
    SELECT order_date, total_amount FROM archive
    UNION ALL
    SELECT order_time::DATE, total_amount FROM live
    WHERE archived AND doc_id NOT IN (SELECT doc_id FROM archived_orders)
)
GROUP BY order_date
