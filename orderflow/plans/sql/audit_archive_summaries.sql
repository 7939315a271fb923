SELECT
    basis,
    coalesce(orders, 0)::BIGINT AS order_count,
    coalesce(amount, 0) AS total_value,
    min_value,
    max_value,
    order_count - (SELECT count(*) FROM archive) AS excess_orders
FROM (
    SELECT 'summaries', sum(total_orders), sum(total_value), min(min_value), max(max_value)
    FROM archive_summaries
    UNION ALL
    SELECT 'archive_rows', count(*), sum(total_amount), min(total_amount), max(total_amount)
    FROM stored
    WHERE source = 'archive'
    UNION ALL
    SELECT 'archive_documents', count(*), sum(total_amount), min(total_amount), max(total_amount)
    FROM archive
) AS totals(basis, orders, amount, min_value, max_value)
