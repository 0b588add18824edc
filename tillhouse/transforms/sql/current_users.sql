FROM {{fitting_users}} QUALIFY pos = max(pos) OVER (PARTITION BY user_id)
