WITH users AS (
    SELECT length(username) > 50 AS username, length(email) > 100 AS email, length(first_name) > 50 AS first_name,
           length(last_name) > 50 AS last_name, length(phone) > 30 AS phone, length(city) > 80 AS city,
           length(street) > 100 AS street, length(zipcode) > 20 AS zipcode, lat IS NULL AS lat, lng IS NULL AS lng
    FROM {{flat_users}}
), products AS (
    SELECT length(title) > 200 AS title, price IS NULL AS price, length(category) > 80 AS category,
           NOT rating_fits AS rating
    FROM {{flat_products}}
), lines AS (
    SELECT unfit.* FROM {{staged_line_misfits}}
), counts AS (
    SELECT 'dim_user' AS table_name, count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM users
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM products
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM lines
)
SELECT table_name, column_name, checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked)) INTO NAME column_name VALUE violations)
