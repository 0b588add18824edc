-- The records of each page's first success, as JSON values; their spelling as text is open.
SELECT endpoint, row_number() OVER (PARTITION BY endpoint ORDER BY page_no, item_index) - 1 AS pos,
       page_no, item_index, response_id, element
FROM {{response_elements}}
WHERE response_id IN (SELECT response_id FROM {{final_attempts}})
