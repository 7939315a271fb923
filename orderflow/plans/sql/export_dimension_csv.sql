SELECT
    dim_name, row_id, nullif(label, '') AS label, measure::DOUBLE AS measure,
    moment::TIMESTAMP AS moment,
    len([cell FOR cell IN cells IF coalesce(cell, '') = ''])::INTEGER AS null_cells
FROM (
    SELECT 'users', user_id, name, age, signup_date,
        [name, email, location, age::VARCHAR, signup_date::VARCHAR]
    FROM users
    UNION ALL
    SELECT 'products', product_id, name, price, NULL,
        [name, category, price::VARCHAR, cost::VARCHAR, warehouse_id::VARCHAR]
    FROM products
    UNION ALL
    SELECT 'inventory', product_id, NULL, stock_quantity, last_restock_time,
        [warehouse_id::VARCHAR, stock_quantity::VARCHAR, last_restock_time::VARCHAR]
    FROM inventory
    UNION ALL
    SELECT 'couriers', courier_id, name, rating, NULL, [name, region, rating::VARCHAR]
    FROM couriers
    UNION ALL
    SELECT 'warehouses', warehouse_id, location, capacity, NULL,
        [location, capacity::VARCHAR, manager_id::VARCHAR]
    FROM warehouses
) AS records(dim_name, row_id, label, measure, moment, cells)
