SELECT
    product_id,
    CASE
        WHEN inventory.product_id IS NULL THEN 'no_inventory'
        WHEN products.product_id IS NULL THEN 'no_product'
        WHEN products.warehouse_id IS DISTINCT FROM inventory.warehouse_id THEN 'other_warehouse'
    END AS finding,
    products.warehouse_id AS listed_warehouse_id,
    inventory.warehouse_id AS stocked_warehouse_id,
    stock_quantity
FROM products
FULL JOIN inventory USING (product_id)
WHERE finding IS NOT NULL
