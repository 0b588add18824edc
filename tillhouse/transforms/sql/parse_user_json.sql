WITH users AS (
    SELECT *,
           list_transform(['lat', 'long'], lambda axis: CASE
               WHEN coalesce(element ->> ('$.address.geolocation.' || axis), '') = '' THEN 0
               WHEN json_type(element, '$.address.geolocation.' || axis) = 'DOUBLE'
                 OR regexp_full_match(element ->> ('$.address.geolocation.' || axis), ' *[+-]?(\d+\.?\d*|\.\d+) *')
               THEN (element ->> ('$.address.geolocation.' || axis))::double
           END) AS point,
           list_transform(
               ['username', 'name.firstname', 'name.lastname', 'phone', 'address.city', 'address.street', 'address.zipcode'],
               lambda path: if(json_exists(element, '$.' || path), element ->> ('$.' || path), '')) AS texts
    FROM {{response_elements}}
    WHERE endpoint = '/users' AND json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT response_id, item_index, (element ->> '$.id')::bigint AS user_id, texts[1] AS username,
       regexp_replace(lower(coalesce(element ->> '$.email', '')),
                      '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS email,
       texts[2] AS first_name, texts[3] AS last_name, texts[4] AS phone,
       texts[5] AS city, texts[6] AS street, texts[7] AS zipcode, point[1] AS lat, point[2] AS lng
FROM users
WHERE list_count(point) = 2
