SELECT payment_type, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share
FROM streamed
WHERE payment_type IS NOT NULL
GROUP BY payment_type
