SELECT
    order_date,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    coalesce(sum(line_count), 0)::BIGINT AS line_count,
    coalesce(sum(total_amount), 0) AS total_value
FROM archive
JOIN (SELECT doc_id, count(*) AS copies FROM archived_orders GROUP BY doc_id) USING (doc_id)
GROUP BY order_date
