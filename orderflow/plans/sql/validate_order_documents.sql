SELECT doc_id, rule_name
FROM (
    SELECT doc_id, unnest([
        CASE WHEN order_id IS NULL OR user_id IS NULL THEN 'missing_id' END,
        CASE WHEN order_time IS NULL THEN 'bad_time' END,
        CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_amount' END,
        CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'bad_discount' END,
        CASE WHEN coalesce(payment_type, '') NOT IN ('Credit Card', 'Wallet', 'Cash')
            THEN 'bad_payment' END,
        CASE WHEN coalesce(status, '') NOT IN ('Pending', 'Shipped', 'Delivered')
            THEN 'bad_status' END,
        CASE WHEN coalesce(line_count, 0) = 0 THEN 'no_lines' END,
        CASE WHEN delivery.order_id <> order_id THEN 'id_mismatch' END
    ]) AS rule_name
    FROM live
)
WHERE rule_name IS NOT NULL
UNION
SELECT doc_id, 'bad_line'
FROM live_lines
WHERE product_id IS NULL OR price IS NULL OR quantity IS NULL OR quantity < 1
UNION
SELECT doc_id, 'id_mismatch' FROM live_lines WHERE line.order_id <> order_id
