SELECT DISTINCT doc_id, product_id FROM archive_lines WHERE product_id IS NOT NULL
