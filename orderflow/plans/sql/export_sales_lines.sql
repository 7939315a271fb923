SELECT
    doc_id, order_time, payment_type, status, user_id, courier_id,
    users.location AS user_location, couriers.name AS courier_name,
    product_id, products.name AS product_name, category, warehouses.location AS warehouse_location,
    quantity, history_lines.price,
    history_lines.price * quantity * (1 - if(discount BETWEEN 0 AND 1, discount, 0)) AS revenue,
    cost * quantity AS goods_cost,
    order_time::DATE AS order_date
FROM history_lines
LEFT JOIN users USING (user_id)
LEFT JOIN couriers USING (courier_id)
LEFT JOIN products USING (product_id)
LEFT JOIN warehouses USING (warehouse_id)
WHERE product_id IS NOT NULL
