WITH due AS (SELECT * FROM live WHERE order_time < '2025-04-29' AND archived IS NOT TRUE)
SELECT
    'live' AS table_name,
    order_time::DATE AS row_date,
    count(*) AS row_count,
    count(*) FILTER (archived OR order_time < '2025-04-29') AS archived_count
FROM live
GROUP BY ALL
UNION ALL
SELECT 'archive', order_date, count(*), count(DISTINCT doc_id)
FROM (
    SELECT order_date, doc_id FROM archived_orders
    UNION ALL
    SELECT order_time::DATE, doc_id FROM due WHERE doc_id NOT IN (SELECT doc_id FROM archived_orders)
)
GROUP BY ALL
UNION ALL
SELECT 'summary', archive_date, count(*), sum(total_orders)::BIGINT
FROM (
    SELECT archive_date, total_orders FROM archive_summaries
    UNION ALL
    SELECT DATE '2025-04-30', count(*) FROM due HAVING count(*) > 0
)
GROUP BY ALL
