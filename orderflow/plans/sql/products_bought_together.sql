SELECT
    *,
    pair_orders * (SELECT count(DISTINCT doc_id) FROM basket_items) / (orders_a * orders_b) AS lift
FROM frequent_pairs
