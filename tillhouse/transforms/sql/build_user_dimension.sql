SELECT row_number() OVER (ORDER BY pos) AS user_key, * EXCLUDE (pos) REPLACE (lat::double AS lat, lng::double AS lng)
FROM {{current_users}}
