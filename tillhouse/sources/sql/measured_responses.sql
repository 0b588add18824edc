-- Each response once, with its array length if it succeeded.
SELECT *, CASE WHEN status < 400 AND try(json_type(body)) = 'ARRAY' THEN try(json_array_length(body))::int END AS records
FROM (SELECT DISTINCT * FROM api_responses)
