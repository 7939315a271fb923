SELECT courier_id, name, region, rating, count(*) AS order_count
FROM live
JOIN couriers USING (courier_id)
GROUP BY ALL
