WITH spans AS (
    SELECT courier_id, doc_id, order_time, actual_time
    FROM history
    WHERE status = 'Delivered' AND courier_id IS NOT NULL AND actual_time > order_time
),
loads AS (
    SELECT begun.courier_id, begun.doc_id, begun.order_time, count(*) AS open_orders
    FROM spans begun
    JOIN spans other ON other.courier_id = begun.courier_id
        AND other.order_time <= begun.order_time
        AND other.actual_time > begun.order_time
    GROUP BY ALL
)
SELECT
    courier_id,
    count(*) AS delivery_count,
    max(open_orders) AS peak_open,
    first(order_time ORDER BY open_orders DESC, order_time) AS peak_time
FROM loads
GROUP BY courier_id
