SELECT
    count(*) FILTER (NOT is_old) AS live_count,
    count(*) FILTER (is_old) AS archive_rows,
    count(*) AS total_orders,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(total_amount) / nullif(count(*), 0), 0) AS avg_order_value,
    count(*) FILTER (NOT is_old AND status = 'Delivered') AS delivered_count,
    count(*) FILTER (NOT is_old AND status = 'Pending') AS pending_count
FROM (
    SELECT *, (
        regexp_full_match(order_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
        AND try_cast(order_time AS TIMESTAMP) < '2024-12-31'
    ) IS TRUE AS is_old
    FROM imported
)
