-- Each archived document once.
SELECT * FROM stored WHERE source = 'archive' QUALIFY row_number() OVER (PARTITION BY doc_id) = 1
