-- The main fields of every valid record in the order files.
WITH records AS (
    SELECT try_cast(cells[1] AS JSON) AS head, try_cast(cells[2] AS JSON) AS items,
        try_cast(cells[3] AS JSON) AS shipment
    FROM csv_cells
    WHERE dim_name = 'orders'
        AND len(cells) = 3
        AND try(json_type(cells[1])) = 'OBJECT'
        AND (cells[2] IS NULL OR try(json_type(cells[2])) = 'ARRAY')
        AND (cells[3] IS NULL OR try(json_type(cells[3])) = 'OBJECT')
)
SELECT
    CASE WHEN json_type(head, '$.order_id') LIKE '%BIGINT'
        THEN try_cast(head ->> 'order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(head, '$.user_id') LIKE '%BIGINT'
        THEN try_cast(head ->> 'user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(head, '$.order_time') = 'VARCHAR'
        THEN head ->> 'order_time' END AS order_time,
    try_cast((head -> 'total_amount')::VARCHAR AS DOUBLE) AS total_amount,
    CASE WHEN json_type(head, '$.payment_type') = 'VARCHAR'
        THEN head ->> 'payment_type' END AS payment_type,
    json_array_length(items)::INTEGER AS line_count,
    list_sum([
        CASE WHEN json_type(amount) LIKE '%BIGINT' THEN try_cast(amount::VARCHAR AS INTEGER) END
        FOR amount IN json_extract(items, '$[*].quantity')
    ])::BIGINT AS units,
    CASE WHEN json_type(shipment, '$.status') = 'VARCHAR' THEN shipment ->> 'status' END AS status,
    CASE WHEN json_type(shipment, '$.courier_id') LIKE '%BIGINT'
        THEN try_cast(shipment ->> 'courier_id' AS BIGINT) END AS courier_id
FROM records
