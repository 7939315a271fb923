SELECT
    stage,
    order_date,
    count(*) AS row_count,
    count(DISTINCT doc_id) AS doc_count,
    coalesce(sum(line_count), 0)::BIGINT AS line_count,
    coalesce(sum(total_amount), 0) AS total_value
FROM (
    SELECT 'stored' AS stage, * FROM stored WHERE source = 'archive'
    UNION ALL
    SELECT unnest(['compacted', 'appended']), * FROM archive
    UNION ALL
    SELECT 'appended', * REPLACE (order_time::DATE AS order_date)
    FROM live
    WHERE order_time < '2025-04-29' AND doc_id NOT IN (SELECT doc_id FROM archived_orders)
)
GROUP BY stage, order_date
