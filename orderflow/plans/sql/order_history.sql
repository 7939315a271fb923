SELECT
    doc_id,
    CASE WHEN source = 'live' AND doc_id IN (SELECT doc_id FROM archived_orders)
        THEN 'both' ELSE source END AS held_in,
    archived, order_time::DATE AS order_date, order_id, user_id, total_amount, status
FROM history
