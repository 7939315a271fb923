WITH parts AS (
    SELECT 'live' AS basis, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue
    FROM live
    WHERE archived IS NOT TRUE
    UNION ALL
    SELECT 'archived', coalesce(sum(total_orders), 0), coalesce(sum(total_value), 0)
    FROM archive_summaries
)
SELECT
    coalesce(basis, 'combined') AS basis,
    sum(orders)::BIGINT AS total_orders,
    sum(revenue) AS total_revenue,
    coalesce(sum(revenue) / nullif(sum(orders), 0), 0) AS avg_order_value
FROM parts
GROUP BY ROLLUP (parts.basis)
