SELECT
    order_date,
    archived,
    count(*) AS row_count,
    count(DISTINCT doc_id) AS doc_count,
    coalesce(sum(total_amount), 0) AS total_value
FROM stored
WHERE source = 'archive' OR archived IS NOT NULL
GROUP BY ALL
