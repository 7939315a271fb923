SELECT *, coalesce(total_revenue / nullif(total_orders, 0), 0) AS avg_order_value
FROM (
    SELECT
        (count(*) + (SELECT coalesce(sum(total_orders), 0) FROM archive_summaries))::BIGINT
            AS total_orders,
        coalesce(sum(total_amount), 0) + (SELECT coalesce(sum(total_value), 0) FROM archive_summaries)
            AS total_revenue,
        count(*) FILTER (status = 'Delivered') AS delivered_count,
        count(*) FILTER (status = 'Pending') AS pending_count
    FROM live
)
