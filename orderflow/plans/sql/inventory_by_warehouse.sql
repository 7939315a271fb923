SELECT
    warehouses.warehouse_id,
    location,
    count(inventory.product_id) AS product_count,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
    coalesce(sum(stock_quantity * cost), 0) AS stock_cost,
    CASE WHEN capacity > 0 THEN stock_units / capacity END AS fill_ratio
FROM warehouses
LEFT JOIN products ON products.warehouse_id = warehouses.warehouse_id
LEFT JOIN inventory ON inventory.product_id = products.product_id
GROUP BY warehouses.warehouse_id, location, capacity
