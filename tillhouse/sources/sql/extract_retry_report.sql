SELECT endpoint, page_no, attempt AS attempts,
       CASE WHEN records IS NULL THEN 'failed' WHEN attempt = 1 THEN 'ok' ELSE 'retried' END AS outcome,
       status AS last_status, [0, 2, 6][attempt] AS wait_seconds, coalesce(records, 0) AS records
FROM {{final_attempts}}
