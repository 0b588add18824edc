WITH first_records AS (
    FROM {{fitting_users}} ANTI JOIN dim_user USING (user_id) QUALIFY pos = min(pos) OVER (PARTITION BY user_id)
), everyone AS (
    FROM dim_user
    UNION ALL
    SELECT (SELECT coalesce(max(user_key), 0) FROM dim_user) + row_number() OVER (ORDER BY pos), * EXCLUDE (pos)
    FROM first_records
)
SELECT everyone.* REPLACE (
    coalesce(latest.email, everyone.email) AS email, coalesce(latest.phone, everyone.phone) AS phone,
    coalesce(latest.city, everyone.city) AS city, everyone.lat::double AS lat, everyone.lng::double AS lng)
FROM everyone LEFT JOIN {{current_users}} latest USING (user_id)
