SELECT *, (row_number() OVER (ORDER BY units DESC, name))::INTEGER AS rank_no
FROM (
    SELECT name, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM streamed_lines
    JOIN products USING (product_id)
    WHERE name IS NOT NULL
    GROUP BY name
)
QUALIFY rank_no <= 10
