SELECT lat AS latitude, lng AS longitude, customer_name, lifetime_value
FROM {{customer_values}}
WHERE abs(lat) <= 90 AND abs(lng) <= 180
