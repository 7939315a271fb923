SELECT
    *,
    sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date) AS running_revenue
FROM (
    SELECT order_time::DATE, count(*), coalesce(sum(total_amount), 0)
    FROM history
    WHERE order_time IS NOT NULL
    GROUP BY ALL
) AS days(order_date, order_count, revenue)
