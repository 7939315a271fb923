SELECT doc_id, order_id, order_info.quantity AS stated_lines, coalesce(line_count, 0) AS actual_lines
FROM live
WHERE stated_lines <> actual_lines
