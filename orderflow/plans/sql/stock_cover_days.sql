SELECT
    product_id,
    stock_quantity,
    coalesce(sold, 0)::BIGINT AS units_sold,
    units_sold / 28 AS daily_units,
    stock_quantity / nullif(daily_units, 0) AS cover_days
FROM inventory
LEFT JOIN (
    SELECT product_id, sum(quantity) AS sold
    FROM live_lines
    WHERE quantity > 0 AND order_time::DATE BETWEEN '2025-04-02' AND '2025-04-29'
    GROUP BY product_id
) USING (product_id)
