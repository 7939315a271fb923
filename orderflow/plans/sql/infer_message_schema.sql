SELECT
    field_path,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS value_count,
    count(DISTINCT (msg_partition, msg_offset)) AS message_count
FROM message_values
GROUP BY ALL
