SELECT
    * EXCLUDE (buyers),
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // buyers)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // buyers)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // buyers)::INTEGER AS spend_score
FROM (
    SELECT
        user_id,
        max(order_time)::DATE AS last_order_date,
        count(*) AS order_count,
        coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS spend_cents,
        count(*) OVER () AS buyers
    FROM history
    WHERE user_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY user_id
)
