SELECT courier_id, name, count(*) AS order_count
FROM streamed
JOIN couriers USING (courier_id)
GROUP BY ALL
