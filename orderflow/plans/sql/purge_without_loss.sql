SELECT
    count(*) FILTER (is_flagged AND NOT in_archive) AS rescued_count,
    count(*) FILTER (is_flagged) AS deleted_count,
    count(*) FILTER (is_live AND NOT is_flagged) AS live_documents,
    count(*) FILTER (is_flagged OR in_archive) AS archive_documents,
    count(*) AS all_documents
FROM (
    SELECT
        bool_or(source = 'live') AS is_live,
        bool_or(source = 'archive') AS in_archive,
        bool_or(archived IS TRUE) AS is_flagged
    FROM stored
    GROUP BY doc_id
)
