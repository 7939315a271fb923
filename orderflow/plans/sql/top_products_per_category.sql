SELECT
    week_start,
    category,
    (row_number() OVER (PARTITION BY week_start, category ORDER BY units DESC, product_id))::INTEGER
        AS rank_no,
    product_id,
    name,
    units
FROM (
    SELECT date_trunc('week', order_date)::DATE, category, product_id, name, sum(quantity)::BIGINT
    FROM archive_lines
    JOIN products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
) AS sold(week_start, category, product_id, name, units)
QUALIFY rank_no <= 3
