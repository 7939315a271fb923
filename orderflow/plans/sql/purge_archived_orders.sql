SELECT
    doc_id, order_date, archived, order_id, total_amount,
    (SELECT count(*) FROM live_orders WHERE archived) AS deleted_count
FROM live
WHERE archived IS NOT TRUE
