WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || email AS contact FROM dim_user WHERE email != ''
    UNION ALL
    SELECT user_id, 'phone ' || phone FROM dim_user WHERE phone NOT IN ('', '000-000-0000')
), labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM dim_user
    UNION ALL
    SELECT contacts.user_id, min(lowest)
    FROM (SELECT contact, min(group_id) AS lowest FROM labels JOIN contacts USING (user_id) GROUP BY contact)
    JOIN contacts USING (contact) JOIN recurring.labels known ON known.user_id = contacts.user_id
    WHERE lowest < known.group_id
    GROUP BY contacts.user_id
)
SELECT user_id, group_id, count(*) OVER same_group AS group_size, coalesce(sum(spent) OVER same_group, 0)::double AS group_value
FROM labels JOIN dim_user USING (user_id)
LEFT JOIN (SELECT user_key, sum(revenue) AS spent FROM fact_orders GROUP BY user_key) USING (user_key)
WINDOW same_group AS (PARTITION BY group_id)
