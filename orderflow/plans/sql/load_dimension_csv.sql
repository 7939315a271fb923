SELECT
    dim_name,
    count(*) FILTER (is_valid AND is_last) AS loaded_rows,
    count(*) FILTER (is_valid AND NOT is_last) AS replaced_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    coalesce(sum(len(cells) - list_count(cells)) FILTER (is_valid AND is_last), 0)::BIGINT
        AS null_cells,
    max(id) FILTER (is_valid) AS max_id
FROM dimension_layouts
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY dim_name, is_valid, id ORDER BY file_name DESC, line_no DESC
    ) = 1 AS is_last
    FROM dimension_records
) USING (dim_name)
GROUP BY dim_name
