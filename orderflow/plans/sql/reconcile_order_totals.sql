SELECT
    doc_id,
    CASE WHEN expected_amount IS NULL THEN 'uncheckable' ELSE 'mismatch' END AS finding,
    total_amount,
    expected_amount,
    total_amount - expected_amount AS difference
FROM (
    SELECT
        *,
        [line.price * line.quantity FOR line IN order_items] AS amounts,
        CASE WHEN total_amount IS NOT NULL AND list_count(amounts) = line_count
            THEN list_sum(amounts) * (1 - discount) END AS expected_amount
    FROM live
)
WHERE expected_amount IS NULL OR abs(difference) > 0.01
