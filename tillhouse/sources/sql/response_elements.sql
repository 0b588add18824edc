-- The array elements of all successful responses.
SELECT response_id, endpoint, page_no,
       unnest(range(records))::int AS item_index, unnest(json_extract(body, '$[*]')) AS element
FROM {{measured_responses}}
WHERE records > 0
