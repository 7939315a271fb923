SELECT location, count(*) AS line_count, count(DISTINCT doc_id) AS order_count
FROM live_lines
JOIN products USING (product_id)
JOIN warehouses USING (warehouse_id)
WHERE location IS NOT NULL
GROUP BY location
