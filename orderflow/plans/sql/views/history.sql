-- Each document once, the live row winning.
SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY source DESC) = 1
