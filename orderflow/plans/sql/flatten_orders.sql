SELECT
    doc_id,
    order_id AS order_order_id,
    user_id AS order_user_id,
    order_time_text AS order_order_time,
    total_amount AS order_total_amount,
    discount AS order_discount,
    order_info.quantity AS order_quantity,
    payment_type AS order_payment_type,
    order_items,
    delivery.delivery_id AS delivery_delivery_id,
    delivery.order_id AS delivery_order_id,
    status AS delivery_status,
    delivery.expected_time AS delivery_expected_time,
    delivery.actual_time AS delivery_actual_time,
    courier_id AS delivery_courier_id,
    order_date,
    archived,
    order_time
FROM live
