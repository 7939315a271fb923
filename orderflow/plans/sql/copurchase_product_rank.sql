WITH RECURSIVE links AS (
    SELECT here, there, pair_orders / sum(pair_orders) OVER (PARTITION BY here) AS share
    FROM (
        SELECT unnest([product_a, product_b]), unnest([product_b, product_a]), pair_orders
        FROM frequent_pairs
    ) AS both_ways(here, there, pair_orders)
),
nodes AS (
    SELECT here AS product_id, count(*) AS link_count, 1 / count(*) OVER () AS even_share
    FROM links
    GROUP BY here
),
steps AS (
    SELECT 0 AS step, product_id, even_share, even_share AS score FROM nodes
    UNION ALL
    SELECT step + 1, there, even_share, 0.15 * even_share + 0.85 * sum(score * share)
    FROM steps
    JOIN links ON here = product_id
    WHERE step < 20
    GROUP BY step, there, even_share
)
SELECT product_id, link_count, score FROM steps JOIN nodes USING (product_id) WHERE step = 20
