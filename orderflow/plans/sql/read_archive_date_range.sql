SELECT
    order_date,
    count(*) AS order_count,
    count(DISTINCT user_id) AS buyer_count,
    sum(total_amount) AS total_value,
    avg(total_amount) AS avg_value,
    min(total_amount) AS min_value,
    max(total_amount) AS max_value
FROM archive
WHERE order_date BETWEEN '2025-02-10' AND '2025-02-16'
GROUP BY order_date
