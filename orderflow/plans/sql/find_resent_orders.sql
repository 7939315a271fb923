SELECT
    doc_id,
    min(doc_id) OVER copies AS original_doc_id,
    count(*) OVER copies AS copy_count,
    total_amount
FROM history
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_time_text IS NOT NULL
WINDOW copies AS (PARTITION BY order_id, user_id, order_time_text)
QUALIFY doc_id <> original_doc_id
