-- count, mean, sample std, min, exact quartiles and max of each numeric ride column.
WITH u AS (SELECT 'rating' AS column_name, rating::DOUBLE AS v FROM rides_info UNION ALL SELECT 'ride_duration' AS column_name, ride_duration::DOUBLE AS v FROM rides_info UNION ALL SELECT 'ride_cost' AS column_name, ride_cost::DOUBLE AS v FROM rides_info UNION ALL SELECT 'speed_avg' AS column_name, speed_avg::DOUBLE AS v FROM rides_info UNION ALL SELECT 'speed_max' AS column_name, speed_max::DOUBLE AS v FROM rides_info UNION ALL SELECT 'stop_times' AS column_name, stop_times::DOUBLE AS v FROM rides_info UNION ALL SELECT 'distance' AS column_name, distance::DOUBLE AS v FROM rides_info UNION ALL SELECT 'refueling' AS column_name, refueling::DOUBLE AS v FROM rides_info UNION ALL SELECT 'user_ride_quality' AS column_name, user_ride_quality::DOUBLE AS v FROM rides_info UNION ALL SELECT 'deviation_normal' AS column_name, deviation_normal::DOUBLE AS v FROM rides_info)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
