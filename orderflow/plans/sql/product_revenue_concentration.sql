SELECT
    *,
    row_number() OVER by_value AS rank_no,
    sum(value_cents) OVER by_value / sum(value_cents) OVER () AS running_share
FROM (
    SELECT product_id, sum(round(price * 100)::BIGINT * quantity)::BIGINT AS value_cents
    FROM archive_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING value_cents > 0
)
WINDOW by_value AS (ORDER BY value_cents DESC, product_id)
