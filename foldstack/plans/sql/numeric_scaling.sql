-- Standard and min-max scaling of test cars with training statistics.
WITH m AS (SELECT avg(car_rating) AS car_rating_m, stddev_pop(car_rating) AS car_rating_s, min(car_rating) AS car_rating_lo, max(car_rating) AS car_rating_hi, avg(year_to_start) AS year_to_start_m, stddev_pop(year_to_start) AS year_to_start_s, min(year_to_start) AS year_to_start_lo, max(year_to_start) AS year_to_start_hi, avg(year_to_work) AS year_to_work_m, stddev_pop(year_to_work) AS year_to_work_s, min(year_to_work) AS year_to_work_lo, max(year_to_work) AS year_to_work_hi, avg(riders) AS riders_m, stddev_pop(riders) AS riders_s, min(riders) AS riders_lo, max(riders) AS riders_hi FROM (SELECT DISTINCT * FROM car_train))
SELECT t.car_id, (t.car_rating - m.car_rating_m) / CASE WHEN m.car_rating_s = 0 OR m.car_rating_s IS NULL THEN 1 ELSE m.car_rating_s END AS car_rating_std, (t.car_rating - m.car_rating_lo) / CASE WHEN m.car_rating_hi - m.car_rating_lo = 0 OR m.car_rating_hi IS NULL THEN 1 ELSE m.car_rating_hi - m.car_rating_lo END AS car_rating_minmax, (t.year_to_start - m.year_to_start_m) / CASE WHEN m.year_to_start_s = 0 OR m.year_to_start_s IS NULL THEN 1 ELSE m.year_to_start_s END AS year_to_start_std, (t.year_to_start - m.year_to_start_lo) / CASE WHEN m.year_to_start_hi - m.year_to_start_lo = 0 OR m.year_to_start_hi IS NULL THEN 1 ELSE m.year_to_start_hi - m.year_to_start_lo END AS year_to_start_minmax, (t.year_to_work - m.year_to_work_m) / CASE WHEN m.year_to_work_s = 0 OR m.year_to_work_s IS NULL THEN 1 ELSE m.year_to_work_s END AS year_to_work_std, (t.year_to_work - m.year_to_work_lo) / CASE WHEN m.year_to_work_hi - m.year_to_work_lo = 0 OR m.year_to_work_hi IS NULL THEN 1 ELSE m.year_to_work_hi - m.year_to_work_lo END AS year_to_work_minmax, (t.riders - m.riders_m) / CASE WHEN m.riders_s = 0 OR m.riders_s IS NULL THEN 1 ELSE m.riders_s END AS riders_std, (t.riders - m.riders_lo) / CASE WHEN m.riders_hi - m.riders_lo = 0 OR m.riders_hi IS NULL THEN 1 ELSE m.riders_hi - m.riders_lo END AS riders_minmax FROM car_test t, m
