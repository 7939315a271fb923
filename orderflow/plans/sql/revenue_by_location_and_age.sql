SELECT
    location,
    CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band,
    count(*) AS order_count,
    count(DISTINCT user_id) AS buyer_count,
    coalesce(sum(total_amount), 0) AS revenue,
    revenue / order_count AS avg_order_value
FROM history
LEFT JOIN users USING (user_id)
GROUP BY location, age_band
