WITH mistyped AS (
    SELECT DISTINCT msg_partition, msg_offset, true AS is_mistyped
    FROM message_values
    WHERE kind <> 'NULL' AND CASE
        WHEN field_path IN ('order', 'delivery', 'order_items[]') THEN kind <> 'OBJECT'
        WHEN field_path = 'order_items' THEN kind <> 'ARRAY'
        WHEN field_path IN ('order.total_amount', 'order.discount', 'order_items[].price')
            THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN field_path IN ('order.quantity', 'order_items[].quantity')
            THEN kind NOT LIKE '%BIGINT' OR try_cast(item::VARCHAR AS INTEGER) IS NULL
        WHEN field_path IN (
            'order.order_id', 'order.user_id',
            'order_items[].order_item_id', 'order_items[].order_id', 'order_items[].product_id',
            'delivery.delivery_id', 'delivery.order_id', 'delivery.courier_id'
        ) THEN kind NOT LIKE '%BIGINT' OR try_cast(item::VARCHAR AS BIGINT) IS NULL
    END
)
SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN coalesce(octet_length(streamed.value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN is_mistyped THEN 'wrong_type'
        WHEN coalesce(json_type(body, '$.order'), 'NULL') = 'NULL' THEN 'no_order'
        ELSE 'accepted'
    END AS outcome,
    CASE WHEN outcome = 'accepted' THEN order_id END AS order_id,
    CASE WHEN outcome = 'accepted' THEN total_amount END AS total_amount
FROM streamed
JOIN message_objects USING (msg_partition, msg_offset)
LEFT JOIN mistyped USING (msg_partition, msg_offset)
