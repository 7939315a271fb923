SELECT
    msg_partition, msg_offset, concat_ws('-', 'orders', msg_partition, msg_offset) AS doc_id,
    order_id, user_id, order_time_text AS order_time, total_amount, payment_type,
    line_count, units, status, courier_id
FROM streamed
