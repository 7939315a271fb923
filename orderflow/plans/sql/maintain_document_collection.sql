WITH old AS (SELECT * FROM live WHERE order_time < '2025-04-29'),
flagged AS (
    SELECT * REPLACE (
        CASE WHEN EXISTS (FROM old) THEN (order_time < '2025-04-29') IS TRUE ELSE archived END
            AS archived
    )
    FROM live
),
documents AS (
    SELECT 'start' AS stage, * FROM live
    UNION ALL
    SELECT 'archived', * FROM flagged
    UNION ALL
    SELECT 'purged', * FROM flagged WHERE archived IS NOT TRUE
),
stages AS (
    SELECT 'start' AS stage, 0::BIGINT AS taken, 0::DOUBLE AS taken_value
    UNION ALL
    SELECT unnest(['archived', 'purged']), count(*), coalesce(sum(total_amount), 0) FROM old
)
SELECT
    stage,
    count(doc_id) AS live_count,
    count(*) FILTER (archived) AS flagged_count,
    taken AS archive_rows,
    (SELECT count(*) FROM archive_summaries) + least(taken, 1) AS summary_rows,
    (count(doc_id) + taken + (SELECT coalesce(sum(total_orders), 0) FROM archive_summaries))::BIGINT
        AS total_orders,
    coalesce(sum(total_amount), 0) + taken_value
        + (SELECT coalesce(sum(total_value), 0) FROM archive_summaries) AS total_revenue,
    count(*) FILTER (status = 'Delivered') AS delivered_count,
    count(*) FILTER (status = 'Pending') AS pending_count
FROM stages
LEFT JOIN documents USING (stage)
GROUP BY stage, taken, taken_value
