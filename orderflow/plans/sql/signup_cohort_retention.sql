SELECT
    cohort_month,
    date_diff('month', signup_date, order_time)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(*) AS order_count,
    active_users / cohort_size AS retention
FROM history
JOIN (
    SELECT
        user_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
) USING (user_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
