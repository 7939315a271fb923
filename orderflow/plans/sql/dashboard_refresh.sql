SELECT panel, label, amount::DOUBLE AS amount
FROM (
    SELECT
        'kpi' AS panel,
        unnest(['total_orders', 'total_revenue', 'avg_order_value', 'delivered', 'pending']) AS label,
        unnest([total_orders, total_revenue, avg_order_value, delivered_count, pending_count])
            AS amount
    FROM headline
    UNION ALL
    SELECT 'payment', payment_type, count(*) FROM live GROUP BY ALL
    UNION ALL
    (
        SELECT 'product', name, coalesce(sum(quantity), 0) AS sold
        FROM live_lines
        JOIN products USING (product_id)
        WHERE name IS NOT NULL
        GROUP BY name
        ORDER BY sold DESC, name
        LIMIT 10
    )
    UNION ALL
    SELECT 'timeline', strftime(order_time, '%Y-%m-%d %H ') || status, count(*) FROM live GROUP BY ALL
    UNION ALL
    SELECT 'courier', courier_id::VARCHAR, count(*)
    FROM live
    JOIN couriers USING (courier_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'warehouse', location, count(*)
    FROM live_lines
    JOIN products USING (product_id)
    JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
WHERE label IS NOT NULL
