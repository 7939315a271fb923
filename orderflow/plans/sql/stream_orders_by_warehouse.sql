SELECT location, count(*) AS line_count, count(DISTINCT (msg_partition, msg_offset)) AS order_count
FROM streamed_lines
JOIN products USING (product_id)
JOIN warehouses USING (warehouse_id)
WHERE location IS NOT NULL
GROUP BY location
