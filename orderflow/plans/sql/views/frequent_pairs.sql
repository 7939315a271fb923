SELECT product_a, product_b, pair_orders, of_a.baskets AS orders_a, of_b.baskets AS orders_b
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM basket_items a
    JOIN basket_items b ON a.doc_id = b.doc_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
JOIN basket_counts of_a ON of_a.product_id = product_a
JOIN basket_counts of_b ON of_b.product_id = product_b
