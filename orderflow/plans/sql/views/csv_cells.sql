-- Both kinds of CSV line, split into cells; no cells if a quoted one is left open.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
    nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END, '')
    FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),')
] END AS cells
FROM (
    SELECT 'orders' AS dim_name, * FROM order_csv_lines
    UNION ALL BY NAME
    SELECT * FROM dimension_csv_lines
)
WHERE line_text <> ''
