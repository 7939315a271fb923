WITH RECURSIVE accounts AS (
    SELECT *, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    FROM users
),
links AS (
    SELECT a.user_id AS here, b.user_id AS there
    FROM accounts a
    JOIN accounts b USING (address)
    WHERE contains(address, '@')
    UNION
    SELECT a.user_id, b.user_id
    FROM accounts a
    JOIN accounts b USING (name, location, age)
    WHERE name <> ''
),
reach AS (
    SELECT user_id, user_id AS reached FROM users
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = reached
)
SELECT
    user_id,
    min(reached) AS person_id,
    count(*) AS account_count,
    coalesce(sum(placed), 0)::BIGINT AS person_orders
FROM reach
LEFT JOIN (SELECT user_id AS reached, count(*) AS placed FROM archive GROUP BY ALL) USING (reached)
GROUP BY user_id
