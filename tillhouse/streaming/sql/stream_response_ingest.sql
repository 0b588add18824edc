SELECT endpoint, time_bucket(INTERVAL 10 MINUTES, requested_at) AS window_start, count(*) AS responses,
       count(*) - count(records) AS failures, coalesce(sum(records), 0)::bigint AS records
FROM {{measured_responses}}
GROUP BY 1, 2
