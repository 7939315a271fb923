WITH sold AS (
    SELECT product_id, order_time::DATE AS day, sum(quantity) AS units
    FROM live_lines
    WHERE quantity > 0 AND order_time::DATE BETWEEN DATE '2025-04-02' AND DATE '2025-04-29'
    GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT product_id, DATE '2025-04-02' + unnest(range(28))::INTEGER AS day FROM sold
),
needs AS (
    SELECT
        product_id,
        avg(coalesce(units, 0)) AS daily_units,
        ceil(daily_units * 7 + 1.645 * sqrt(var_pop(coalesce(units, 0)) * 7))::BIGINT
            AS reorder_point
    FROM calendar
    LEFT JOIN sold USING (product_id, day)
    GROUP BY product_id
)
SELECT
    product_id, warehouse_id, stock_quantity, daily_units, reorder_point,
    reorder_point - stock_quantity AS missing_units
FROM inventory
JOIN needs USING (product_id)
WHERE stock_quantity < reorder_point
