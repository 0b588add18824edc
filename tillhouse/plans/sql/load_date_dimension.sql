FROM dim_date
UNION ALL
SELECT strftime(d, '%Y%m%d')::bigint AS date_key, d, year(d)::smallint, quarter(d)::smallint, month(d)::smallint,
       monthname(d), week(d)::smallint, (isodow(d) - 1)::smallint, dayname(d),
       isodow(d) > 5, day(d) = 1, day(d + 1) = 1, day(d + 1) = 1 AND month(d) % 3 = 0
FROM (SELECT DATE '2023-01-01' + n::int AS d FROM range(1169) AS days(n))
WHERE date_key NOT IN (SELECT date_key FROM dim_date)
