WITH placed AS (
    SELECT total_amount, status, CASE
        WHEN msg_time >= '2025-05-04' THEN 'streamed'
        WHEN order_time < '2025-05-03' THEN 'archived'
        ELSE 'stored'
    END AS place
    FROM streamed
)
SELECT
    basis,
    count(place) AS total_orders,
    coalesce(sum(total_amount), 0) AS total_revenue,
    count(*) FILTER (status = 'Delivered' AND place <> 'archived') AS delivered_count,
    count(*) FILTER (status = 'Pending' AND place <> 'archived') AS pending_count
FROM (VALUES ('archived'), ('stored'), ('streamed'), ('combined')) AS bases(basis)
LEFT JOIN placed ON basis IN (place, 'combined')
GROUP BY basis
