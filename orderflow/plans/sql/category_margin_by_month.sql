SELECT
    order_month,
    category,
    sum(quantity)::BIGINT AS units,
    sum(paid) AS revenue,
    sum(cost * quantity) AS goods_cost,
    revenue - goods_cost AS margin
FROM (
    SELECT
        strftime(order_time, '%Y-%m') AS order_month, category, cost, quantity,
        sold.price * quantity * (1 - if(discount BETWEEN 0 AND 1, discount, 0)) AS paid
    FROM history_lines sold
    JOIN products USING (product_id)
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
