SELECT
    product_id,
    arg_min(doc_id, taken) AS doc_id,
    min(order_time) AS order_time,
    count(*) AS short_orders,
    max(taken - stock_quantity)::BIGINT AS short_units
FROM (
    SELECT product_id, stock_quantity, order_time, doc_id,
        sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY order_time, doc_id) AS taken
    FROM live_lines
    JOIN inventory USING (product_id)
    WHERE quantity > 0 AND order_time >= last_restock_time
    GROUP BY product_id, stock_quantity, order_time, doc_id
)
WHERE taken > stock_quantity
GROUP BY product_id
