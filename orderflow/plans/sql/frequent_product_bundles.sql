WITH occurrences AS (
    SELECT a.doc_id, product_a, product_b, pair_orders
    FROM basket_items a
    JOIN basket_items b USING (doc_id)
    JOIN frequent_pairs ON product_a = a.product_id AND product_b = b.product_id
)
SELECT
    ab.product_a,
    ab.product_b,
    ac.product_b AS product_c,
    count(*) AS bundle_orders,
    count(*) / min(least(ab.pair_orders, ac.pair_orders, bc.pair_orders)) AS best_confidence
FROM occurrences ab
JOIN occurrences ac USING (doc_id, product_a)
JOIN frequent_pairs bc ON bc.product_a = ab.product_b AND bc.product_b = ac.product_b
GROUP BY ALL
HAVING count(*) >= 3
