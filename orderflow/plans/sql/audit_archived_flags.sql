SELECT
    doc_id,
    CASE
        WHEN archived AND copies IS NULL THEN 'flagged_not_archived'
        WHEN archived AND copies > 1 THEN 'archived_repeatedly'
        WHEN archived IS NOT TRUE AND copies > 0 THEN 'archived_not_flagged'
    END AS finding,
    coalesce(copies, 0) AS archive_rows,
    total_amount
FROM live
LEFT JOIN (SELECT doc_id, count(*) AS copies FROM archived_orders GROUP BY doc_id) USING (doc_id)
WHERE finding IS NOT NULL
