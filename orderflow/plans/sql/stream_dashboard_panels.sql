WITH totals AS (
    SELECT
        count(*) + (SELECT coalesce(sum(total_orders), 0) FROM archive_summaries) AS orders,
        coalesce(sum(total_amount), 0)
            + (SELECT coalesce(sum(total_value), 0) FROM archive_summaries) AS revenue,
        count(*) FILTER (status = 'Delivered') AS delivered,
        count(*) FILTER (status = 'Pending') AS pending
    FROM streamed
)
SELECT panel, label, amount::DOUBLE AS amount
FROM (
    SELECT
        'kpi' AS panel,
        unnest(['total_orders', 'total_revenue', 'avg_order_value', 'delivered', 'pending'])
            AS label,
        unnest([orders, revenue, coalesce(revenue / nullif(orders, 0), 0), delivered, pending])
            AS amount
    FROM totals
    UNION ALL
    SELECT 'payment', payment_type, count(*) FROM streamed GROUP BY ALL
    UNION ALL
    (
        SELECT 'product', name, coalesce(sum(quantity), 0) AS sold
        FROM streamed_lines
        JOIN products USING (product_id)
        WHERE name IS NOT NULL
        GROUP BY name
        ORDER BY sold DESC, name
        LIMIT 10
    )
    UNION ALL
    SELECT 'timeline', strftime(order_time, '%Y-%m-%d %H ') || status, count(*)
    FROM streamed
    GROUP BY ALL
    UNION ALL
    SELECT 'courier', courier_id::VARCHAR, count(*)
    FROM streamed
    JOIN couriers USING (courier_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'warehouse', location, count(*)
    FROM streamed_lines
    JOIN products USING (product_id)
    JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
WHERE label IS NOT NULL
