SELECT
    doc_id, line_no::INTEGER AS line_no, line.product_id, line.quantity, line.price,
    name AS product_name, category, products.price AS list_price, warehouse_id, location
FROM (
    SELECT doc_id, generate_subscripts(order_items, 1) AS line_no, unnest(order_items) AS line
    FROM live_orders
)
LEFT JOIN products ON products.product_id = line.product_id
LEFT JOIN warehouses USING (warehouse_id)
WHERE line.product_id IS NOT NULL
