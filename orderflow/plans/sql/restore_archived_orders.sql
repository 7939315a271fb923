WITH updates AS (SELECT * FROM archive WHERE order_date BETWEEN '2025-03-20' AND '2025-04-01')
SELECT
    doc_id, order_date, true AS archived, total_amount,
    CASE WHEN doc_id IN (SELECT doc_id FROM live) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM updates
UNION ALL
SELECT doc_id, order_date, archived, total_amount, 'kept'
FROM live
WHERE doc_id NOT IN (SELECT doc_id FROM updates)
