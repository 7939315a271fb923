SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id
