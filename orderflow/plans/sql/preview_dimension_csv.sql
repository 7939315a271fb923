-- Both sides are compared as the text of their typed values.
WITH present(dim_name, id, old_cells) AS (
    SELECT 'users', user_id, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM users
    UNION ALL
    SELECT 'products', product_id, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM products
    UNION ALL
    SELECT 'inventory', product_id, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM inventory
    UNION ALL
    SELECT 'couriers', courier_id, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM couriers
    UNION ALL
    SELECT 'warehouses', warehouse_id, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM warehouses
),
updates AS (
    SELECT dim_name, id, cells
    FROM dimension_records
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY dim_name, id ORDER BY file_name DESC, line_no DESC) = 1
),
compared AS (
    SELECT
        dim_name, string_split(header, ',')[place] AS column_name,
        old_cells, old_cells[place] AS old_value,
        CASE kinds[place]
            WHEN 's' THEN cells[place]
            WHEN 'n' THEN try_cast(cells[place] AS DOUBLE)::VARCHAR
            WHEN 'd' THEN try_cast(cells[place] AS DATE)::VARCHAR
            WHEN 't' THEN try_cast(cells[place] AS TIMESTAMP)::VARCHAR
            ELSE try_cast(cells[place] AS BIGINT)::VARCHAR
        END AS new_value
    FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM updates)
    JOIN dimension_layouts USING (dim_name)
    LEFT JOIN present USING (dim_name, id)
    WHERE place > 1
)
SELECT
    dim_name,
    column_name,
    CASE
        WHEN old_cells IS NULL THEN 'inserted'
        WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged'
        WHEN old_value IS NULL THEN 'filled'
        WHEN new_value IS NULL THEN 'cleared'
        ELSE 'changed'
    END AS effect,
    count(*) AS row_count
FROM compared
GROUP BY ALL
