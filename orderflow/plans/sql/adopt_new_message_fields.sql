SELECT
    msg_partition,
    msg_offset,
    CASE WHEN order_time < '2025-05-07' THEN 'archive' ELSE 'live' END AS held_in,
    total_amount,
    CASE WHEN json_type(body, '$.order.coupon') = 'VARCHAR'
        THEN body ->> '$.order.coupon' END AS coupon,
    CASE WHEN json_type(body, '$.delivery.tracking.code') = 'VARCHAR'
        THEN body ->> '$.delivery.tracking.code' END AS tracking_code,
    coalesce(len([
        kind FOR kind IN json_type(body, '$.order_items[*].event_time') IF kind = 'VARCHAR'
    ]), 0)::INTEGER AS timed_lines
FROM streamed
LEFT JOIN (
    SELECT msg_partition, msg_offset, body FROM message_objects WHERE msg_time >= '2025-05-04'
) USING (msg_partition, msg_offset)
