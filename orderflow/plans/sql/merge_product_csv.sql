WITH updates AS (
    SELECT id, cells
    FROM dimension_records
    WHERE dim_name = 'products' AND is_valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM products WHERE product_id NOT IN (SELECT id FROM updates)
UNION ALL
SELECT
    id, cells[2], cells[3], cells[4]::DOUBLE, cells[5]::DOUBLE, cells[6]::BIGINT,
    CASE WHEN id IN (SELECT product_id FROM products) THEN 'updated' ELSE 'inserted' END
FROM updates
