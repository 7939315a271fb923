WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM frequent_pairs
    WHERE pair_orders * 10 >= greatest(orders_a, orders_b)
),
reach AS (
    SELECT product_id, product_id AS reached FROM basket_counts
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
