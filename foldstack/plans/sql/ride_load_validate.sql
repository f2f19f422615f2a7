-- Distinct rides with a usable date, with the repaired ride day.
WITH r AS (SELECT DISTINCT * FROM rides_info),
p AS (SELECT r.*, CAST(regexp_extract_all(ride_date, '\d+')[1] AS BIGINT) AS y, CAST(regexp_extract_all(ride_date, '\d+')[2] AS BIGINT) AS m, CAST(regexp_extract_all(ride_date, '\d+')[3] AS BIGINT) AS d, len(regexp_extract_all(ride_date, '\d+')) AS k FROM r)
SELECT ride_id, user_id, car_id, ride_date, rating, ride_duration, ride_cost, speed_avg, speed_max, stop_times, distance, refueling, user_ride_quality, deviation_normal, make_date(y, m, least(d, day(last_day(make_date(y, m, 1))))) AS ride_day
FROM p WHERE k >= 3 AND y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
