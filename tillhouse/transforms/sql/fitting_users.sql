FROM {{flat_users}}
WHERE user_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  AND length(username) <= 50 AND length(email) <= 100 AND length(first_name) <= 50 AND length(last_name) <= 50
  AND length(phone) <= 30 AND length(city) <= 80 AND length(street) <= 100 AND length(zipcode) <= 20
