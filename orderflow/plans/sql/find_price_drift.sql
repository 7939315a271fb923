SELECT
    product_id,
    products.price AS list_price,
    count(*) AS line_count,
    count(*) FILTER (abs(sold.price - products.price) > 0.005) AS off_price_lines,
    min(sold.price) AS min_price,
    avg(sold.price) AS avg_price,
    max(sold.price) AS max_price
FROM live_lines sold
JOIN products USING (product_id)
WHERE sold.price IS NOT NULL
GROUP BY ALL
HAVING off_price_lines > 0
