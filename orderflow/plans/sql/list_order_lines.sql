SELECT
    doc_id, line_no::INTEGER AS line_no, user_id, order_time_text AS order_time,
    order_info.quantity AS order_quantity,
    line.order_item_id, line.product_id, line.quantity, line.price
FROM (
    SELECT *, generate_subscripts(order_items, 1) AS line_no, unnest(order_items) AS line FROM live
    UNION ALL
    SELECT *, 0, NULL FROM live WHERE coalesce(line_count, 0) = 0
)
