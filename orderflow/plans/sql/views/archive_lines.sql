SELECT *, line.product_id, line.quantity, line.price
FROM (SELECT * EXCLUDE (order_items), unnest(order_items) AS line FROM archive)
