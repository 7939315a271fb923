SELECT msg_partition, msg_offset, order_id, order_time_text AS order_time, total_amount
FROM streamed
WHERE msg_time >= '2025-05-02'
