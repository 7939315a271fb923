SELECT
    order_id, user_id, order_time_text AS order_time, total_amount, payment_type,
    line_count, units, status, courier_id
FROM streamed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value) = 1
