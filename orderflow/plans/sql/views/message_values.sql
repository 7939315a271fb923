-- Every member and array element of every JSON object, at any depth.
WITH RECURSIVE node AS (
    SELECT msg_partition, msg_offset, '' AS path, body AS item
    FROM message_objects
    WHERE body IS NOT NULL
    UNION ALL
    SELECT msg_partition, msg_offset, path || child.step, child.item
    FROM (
        SELECT msg_partition, msg_offset, path, unnest(CASE json_type(item)
            WHEN 'OBJECT' THEN [
                {step: '.' || name, item: json_extract(item, '/' || name)}
                FOR name IN json_keys(item)
            ]
            WHEN 'ARRAY' THEN [{step: '[]', item: one} FOR one IN json_extract(item, '$[*]')]
        END) AS child
        FROM node
    )
)
SELECT msg_partition, msg_offset, path[2:] AS field_path, item, json_type(item) AS kind
FROM node
WHERE path <> ''
