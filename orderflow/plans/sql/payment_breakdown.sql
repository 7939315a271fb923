SELECT
    payment_type,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, payment_type))::INTEGER AS rank_no
FROM live
WHERE payment_type IS NOT NULL
GROUP BY payment_type
