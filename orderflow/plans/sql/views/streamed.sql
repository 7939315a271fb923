-- Every message as a flat order. Quotes stay in a number's text, so a quoted number fails to cast.
SELECT
    *,
    CASE WHEN regexp_full_match(
        order_time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
    ) THEN try_cast(order_time_text AS TIMESTAMP) END AS order_time,
    len(order_items)::INTEGER AS line_count,
    list_sum([line.quantity FOR line IN order_items])::BIGINT AS units
FROM (
    SELECT
        msg_partition, msg_offset, msg_time, value,
        ids[1] AS order_id, ids[2] AS user_id, ids[3] AS courier_id,
        texts[1] AS order_time_text, texts[2] AS payment_type, texts[3] AS status,
        try_cast((body -> '$.order.total_amount')::VARCHAR AS DOUBLE) AS total_amount,
        CASE WHEN json_type(body, '$.order_items') = 'ARRAY' THEN [
            {
                product_id: CASE WHEN json_type(line, '$.product_id') LIKE '%BIGINT'
                    THEN try_cast(line ->> '$.product_id' AS BIGINT) END,
                quantity: CASE WHEN json_type(line, '$.quantity') LIKE '%BIGINT'
                    THEN try_cast(line ->> '$.quantity' AS INTEGER) END
            }
            FOR line IN json_extract(body, '$.order_items[*]')
        ] END AS order_items
    FROM (
        SELECT
            *,
            [
                CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS BIGINT) END
                FOR v IN json_extract(
                    body, ['$.order.order_id', '$.order.user_id', '$.delivery.courier_id']
                )
            ] AS ids,
            [
                CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
                FOR v IN json_extract(
                    body, ['$.order.order_time', '$.order.payment_type', '$.delivery.status']
                )
            ] AS texts
        FROM message_objects
    )
)
