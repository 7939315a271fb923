-- Every live and archived row, flat and with parsed times.
SELECT
    source, doc_id, order_date, archived, order_info, order_items, delivery,
    order_info.order_id, order_info.user_id, order_info.order_time AS order_time_text,
    order_info.total_amount, order_info.discount, order_info.payment_type,
    delivery.status, delivery.courier_id,
    times[1] AS order_time, times[2] AS expected_time, times[3] AS actual_time,
    len(order_items)::INTEGER AS line_count,
    list_sum([line.quantity FOR line IN order_items])::BIGINT AS units
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(t AS TIMESTAMP) END
        FOR t IN [order_info.order_time, delivery.expected_time, delivery.actual_time]
    ] AS times
    FROM (
        SELECT 'live' AS source, * FROM live_orders
        UNION ALL BY NAME
        SELECT 'archive' AS source, * FROM archived_orders
    )
)
