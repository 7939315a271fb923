SELECT *, line.product_id, line.quantity
FROM (SELECT msg_partition, msg_offset, unnest(order_items) AS line FROM streamed)
