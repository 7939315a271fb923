SELECT
    order_date,
    count(*) AS order_count,
    sum(total_amount) AS total_value,
    avg(total_amount) AS avg_value,
    min(total_amount) AS min_value,
    max(total_amount) AS max_value,
    count(*) FILTER (source = 'live') AS added_orders
FROM (
    SELECT source, order_date, total_amount FROM archive
    UNION ALL
    SELECT source, order_time::DATE, total_amount
    FROM live
    WHERE doc_id NOT IN (SELECT doc_id FROM archived_orders)
)
WHERE order_date IS NOT NULL
GROUP BY order_date
