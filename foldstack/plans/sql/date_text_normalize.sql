-- Normal text and repaired date of each distinct raw date text of the three tables.
WITH r AS (SELECT DISTINCT 'ride_date' AS source, ride_date AS raw_text FROM rides_info WHERE ride_date IS NOT NULL
           UNION SELECT DISTINCT 'first_ride_date', first_ride_date FROM driver_info WHERE first_ride_date IS NOT NULL
           UNION SELECT DISTINCT 'fix_date', fix_date FROM fix_info WHERE fix_date IS NOT NULL),
p AS (SELECT source, raw_text, CASE WHEN len(regexp_extract_all(raw_text, '\d+')) >= 3 THEN printf('%04d-%02d-%02d', CAST(regexp_extract_all(raw_text, '\d+')[1] AS BIGINT), CAST(regexp_extract_all(raw_text, '\d+')[2] AS BIGINT), CAST(regexp_extract_all(raw_text, '\d+')[3] AS BIGINT)) END AS norm_text, CAST(regexp_extract_all(raw_text, '\d+')[1] AS BIGINT) AS y, CAST(regexp_extract_all(raw_text, '\d+')[2] AS BIGINT) AS m, CAST(regexp_extract_all(raw_text, '\d+')[3] AS BIGINT) AS d, len(regexp_extract_all(raw_text, '\d+')) AS k FROM r)
SELECT source, raw_text, norm_text, CASE WHEN k >= 3 AND y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d >= 1 THEN make_date(y, m, least(d, day(last_day(make_date(y, m, 1))))) END AS repaired FROM p
