SELECT
    CASE
        WHEN kind LIKE '%BIGINT' THEN try_cast(item::VARCHAR AS BIGINT)
        WHEN kind = 'DOUBLE' THEN try_cast(trunc(item::DOUBLE) AS BIGINT)
        WHEN kind = 'VARCHAR'
            THEN try_cast(regexp_extract(item ->> '$', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)
    END AS product_id,
    count(*) AS line_count,
    count(*) FILTER (kind NOT LIKE '%BIGINT') AS recovered_lines
FROM message_values
WHERE field_path = 'order_items[].product_id' AND product_id IS NOT NULL
GROUP BY ALL
