-- Every message, with its JSON if that is an object.
SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS body
FROM (SELECT *, try(decode(value)) AS text FROM order_messages)
