SELECT
    from_location,
    to_location,
    count(DISTINCT doc_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT doc_id) FILTER (senders > 1) AS split_orders
FROM (
    SELECT
        doc_id, quantity, warehouses.location AS from_location, users.location AS to_location,
        count(DISTINCT warehouse_id) OVER (PARTITION BY doc_id) AS senders
    FROM history_lines
    JOIN products USING (product_id)
    JOIN warehouses USING (warehouse_id)
    JOIN users USING (user_id)
    WHERE from_location IS NOT NULL AND to_location IS NOT NULL
)
GROUP BY ALL
