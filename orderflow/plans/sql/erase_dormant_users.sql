WITH dormant AS (
    SELECT user_id FROM users WHERE signup_date < '2025-03-01'
    EXCEPT
    SELECT user_id FROM stored WHERE order_time >= '2025-03-01'
)
SELECT
    source AS table_name,
    doc_id AS row_id,
    count(*) AS row_count,
    any_value(user_id) FILTER (user_id NOT IN (SELECT user_id FROM dormant)) AS user_id,
    any_value(total_amount) AS total_amount
FROM stored
GROUP BY source, doc_id
UNION ALL
SELECT 'users', user_id::VARCHAR, 1, user_id, NULL
FROM users ANTI JOIN dormant USING (user_id)
