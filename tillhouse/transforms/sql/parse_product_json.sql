SELECT response_id, item_index, (element ->> '$.id')::bigint AS product_id,
       if(json_exists(element, '$.title'), element ->> '$.title', '') AS title,
       printf('%.2f', coalesce(element ->> '$.price', '0')::double)::double AS price,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(element ->> '$.category', '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS category,
       left(coalesce(element ->> '$.description', ''), 300) AS description,
       if(json_exists(element, '$.image'), element ->> '$.image', '') AS image_url,
       if(json_type(element, '$.rating.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), element ->> '$.rating.rate', NULL)::double AS rating,
       if(json_type(element, '$.rating.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), element ->> '$.rating.count', NULL)::int AS rating_count
FROM {{response_elements}}
WHERE endpoint = '/products' AND json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
  AND (json_type(element, '$.price') = 'DOUBLE'
       OR regexp_full_match(coalesce(element ->> '$.price', '0'), ' *[+-]?(\d+\.?\d*|\.\d+) *'))
