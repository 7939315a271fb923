SELECT
    week_start,
    count(*) AS doc_count,
    verdict.key AS rule_name,
    count(*) FILTER (verdict.value) AS fault_count,
    fault_count / doc_count AS fault_share
FROM (
    SELECT date_trunc('week', order_time)::DATE AS week_start, unnest(map_entries(MAP {
        'missing_id': order_id IS NULL OR user_id IS NULL,
        'bad_time': order_time IS NULL,
        'bad_amount': total_amount IS NULL OR total_amount < 0,
        'bad_discount': discount IS NULL OR discount < 0 OR discount > 1,
        'bad_payment': coalesce(payment_type, '') NOT IN ('Credit Card', 'Wallet', 'Cash'),
        'bad_status': coalesce(status, '') NOT IN ('Pending', 'Shipped', 'Delivered'),
        'no_lines': coalesce(line_count, 0) = 0,
        'bad_line': list_bool_or([
            line.product_id IS NULL OR line.price IS NULL OR coalesce(line.quantity, 0) < 1
            FOR line IN order_items
        ]),
        'id_mismatch': delivery.order_id <> order_id
            OR list_bool_or([line.order_id <> order_id FOR line IN order_items])
    })) AS verdict
    FROM history
)
GROUP BY week_start, rule_name
