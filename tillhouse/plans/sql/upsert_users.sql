WITH incoming AS {{current_users}}, merged AS (
    SELECT stored.*, 'unchanged' AS action FROM dim_user stored ANTI JOIN incoming USING (user_id)
    UNION ALL
    SELECT stored.* REPLACE (incoming.email AS email, incoming.city AS city, incoming.phone AS phone),
           if([stored.email, stored.city, stored.phone] IS DISTINCT FROM [incoming.email, incoming.city, incoming.phone],
              'updated', 'unchanged')
    FROM dim_user stored JOIN incoming USING (user_id)
    UNION ALL
    SELECT (SELECT coalesce(max(user_key), 0) FROM dim_user) + row_number() OVER (ORDER BY pos), * EXCLUDE (pos), 'inserted'
    FROM incoming ANTI JOIN dim_user USING (user_id)
)
SELECT * REPLACE (lat::double AS lat, lng::double AS lng) FROM merged
