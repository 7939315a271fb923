SELECT
    doc_id,
    status,
    courier_id,
    name AS courier_name,
    date_sub('hour', expected_time, TIMESTAMP '2025-04-30 18:00:00') AS hours_overdue,
    row_number() OVER (PARTITION BY courier_id ORDER BY expected_time, doc_id) AS queue_no
FROM live
LEFT JOIN couriers USING (courier_id)
WHERE status IN ('Pending', 'Shipped') AND expected_time < '2025-04-30 18:00:00'
