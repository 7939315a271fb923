WITH taken AS (
    SELECT line.product_id, sum(line.quantity) AS units
    FROM (SELECT unnest(order_items) AS line FROM (SELECT DISTINCT value, order_items FROM streamed))
    WHERE line.quantity > 0
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(units, 0)::BIGINT AS units_ordered,
    stock_quantity - units_ordered AS stock_left
FROM inventory
LEFT JOIN taken USING (product_id)
