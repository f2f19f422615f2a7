-- Repaired ride date and its parts per distinct ride.
WITH r AS (SELECT DISTINCT ride_id, ride_date FROM (SELECT DISTINCT * FROM rides_info)),
p AS (SELECT ride_id, CAST(regexp_extract_all(ride_date, '\d+')[1] AS BIGINT) AS y, CAST(regexp_extract_all(ride_date, '\d+')[2] AS BIGINT) AS m, CAST(regexp_extract_all(ride_date, '\d+')[3] AS BIGINT) AS d, len(regexp_extract_all(ride_date, '\d+')) AS k FROM r),
q AS (SELECT ride_id, CASE WHEN k >= 3 AND y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d >= 1 THEN make_date(y, m, least(d, day(last_day(make_date(y, m, 1))))) END AS ride_day FROM p)
SELECT ride_id, ride_day, year(ride_day)::INT AS year, month(ride_day)::INT AS month, day(ride_day)::INT AS day,
       CAST((dayofweek(ride_day) + 6) % 7 AS INTEGER) AS weekday FROM q
