-- The user feed, cleaned. A coordinate is null if it is unreadable or too large.
WITH texts AS (
    SELECT pos, id AS user_id, coalesce(username, '') AS username,
           regexp_replace(lower(coalesce(email, '')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS email,
           coalesce(name.firstname, '') AS first_name, coalesce(name.lastname, '') AS last_name,
           coalesce(phone, '') AS phone, coalesce(address.city, '') AS city,
           coalesce(address.street, '') AS street, coalesce(address.zipcode, '') AS zipcode,
           list_transform([address.geolocation.lat, address.geolocation.long], lambda x: CASE
               WHEN coalesce(x, '') = '' THEN 0
               WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(trim(x) AS decimal(10,6))
           END) AS point
    FROM raw_users
)
SELECT * EXCLUDE (point), point[1] AS lat, point[2] AS lng FROM texts
