SELECT
    courier_id,
    name,
    rating,
    count(*) AS delivery_count,
    count(*) FILTER (delay > 0) AS late_count,
    avg(delay) AS avg_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT courier_id, (epoch_us(actual_time) - epoch_us(expected_time)) // 60000000 AS delay
    FROM history
    WHERE status = 'Delivered' AND courier_id IS NOT NULL AND delay IS NOT NULL
)
LEFT JOIN couriers USING (courier_id)
GROUP BY ALL
