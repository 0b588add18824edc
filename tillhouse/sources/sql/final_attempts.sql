-- Per page, the attempt at which fetching ended.
WITH allowed AS (
    SELECT *, (row_number() OVER (PARTITION BY endpoint, page_no ORDER BY response_id))::int AS attempt
    FROM {{measured_responses}}
    QUALIFY attempt <= 3
)
FROM allowed
WINDOW page AS (PARTITION BY endpoint, page_no)
QUALIFY attempt = coalesce(min(attempt) FILTER (records IS NOT NULL) OVER page, max(attempt) OVER page)
