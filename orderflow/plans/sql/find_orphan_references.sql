SELECT kind, missing_id, count(*) AS reference_count, count(DISTINCT doc_id) AS order_count
FROM (
    SELECT 'user', user_id, doc_id FROM live ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'courier', courier_id, doc_id FROM live ANTI JOIN couriers USING (courier_id)
    UNION ALL
    SELECT 'product', product_id, doc_id FROM live_lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'warehouse', warehouse_id, doc_id
    FROM live_lines
    JOIN products USING (product_id)
    ANTI JOIN warehouses USING (warehouse_id)
) AS orphans(kind, missing_id, doc_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
