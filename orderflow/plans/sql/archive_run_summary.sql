SELECT total_orders, total_value, avg_value, min_value, max_value, archive_date, false AS is_new
FROM archive_summaries
UNION ALL
SELECT
    count(*), sum(total_amount), avg(total_amount), min(total_amount), max(total_amount),
    DATE '2025-04-30', true
FROM live
WHERE order_time < '2025-04-29'
HAVING count(*) > 0
