-- Cell kinds: l = 64-bit and i = 32-bit integer, n = number, s = text, d = date, t = time.
SELECT * FROM (VALUES
    ('users', 'user_id,name,email,location,age,signup_date', 'lsssid'),
    ('products', 'product_id,name,category,price,cost,warehouse_id', 'lssnnl'),
    ('inventory', 'product_id,warehouse_id,stock_quantity,last_restock_time', 'llit'),
    ('couriers', 'courier_id,name,region,rating', 'lssn'),
    ('warehouses', 'warehouse_id,location,capacity,manager_id', 'lsil')
) AS layout(dim_name, header, kinds)
