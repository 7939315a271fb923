SELECT
    sum(orders)::BIGINT AS total_orders,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(revenue) / nullif(sum(orders), 0), 0) AS avg_order_value,
    max(delivered) AS delivered_count,
    max(pending) AS pending_count
FROM (
    SELECT
        count(*), sum(total_amount),
        count(*) FILTER (status = 'Delivered'), count(*) FILTER (status = 'Pending')
    FROM streamed
    UNION ALL
    SELECT total_orders, total_value, 0, 0 FROM archive_summaries
) AS parts(orders, revenue, delivered, pending)
