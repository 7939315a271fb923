SELECT
    dim_name, file_name, line_no, cells, try_cast(cells[1] AS BIGINT) AS id,
    coalesce(len(cells) = len(kinds) AND cells[1] IS NOT NULL AND list_bool_and([
        cell IS NULL OR CASE kinds[place]
            WHEN 's' THEN true
            WHEN 'l' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) NOTNULL
            WHEN 'i' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) NOTNULL
            WHEN 'n' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            WHEN 'd' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                AND try_cast(cell AS DATE) NOTNULL
            WHEN 't' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                AND try_cast(cell AS TIMESTAMP) NOTNULL
        END
        FOR cell, place IN cells
    ]), false) AS is_valid
FROM csv_cells
JOIN dimension_layouts USING (dim_name)
WHERE line_text <> header
