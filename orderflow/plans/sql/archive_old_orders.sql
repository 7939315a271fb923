SELECT
    doc_id,
    CASE WHEN any_old OR too_large THEN order_time::DATE ELSE order_date END AS order_date,
    CASE WHEN any_old THEN is_old WHEN too_large THEN true ELSE archived END AS archived,
    total_amount,
    (CASE WHEN any_old THEN is_old ELSE too_large END)::BIGINT AS archive_rows
FROM (
    SELECT
        *,
        coalesce(order_time < '2025-04-29', false) AS is_old,
        bool_or(is_old) OVER () AS any_old,
        (
            SELECT sum(length(regexp_replace(to_json(live_orders), '"\w+":null,?', '', 'g')))
            FROM live_orders
        ) > 5 * 1024 * 1024 AS too_large
    FROM live
)
