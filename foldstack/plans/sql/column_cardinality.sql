-- Distinct non-null values per ride column.
SELECT 'ride_id' AS column_name, count(DISTINCT ride_id) AS "distinct" FROM rides_info UNION ALL SELECT 'user_id' AS column_name, count(DISTINCT user_id) AS "distinct" FROM rides_info UNION ALL SELECT 'car_id' AS column_name, count(DISTINCT car_id) AS "distinct" FROM rides_info UNION ALL SELECT 'ride_date' AS column_name, count(DISTINCT ride_date) AS "distinct" FROM rides_info UNION ALL SELECT 'rating' AS column_name, count(DISTINCT rating) AS "distinct" FROM rides_info UNION ALL SELECT 'ride_duration' AS column_name, count(DISTINCT ride_duration) AS "distinct" FROM rides_info UNION ALL SELECT 'ride_cost' AS column_name, count(DISTINCT ride_cost) AS "distinct" FROM rides_info UNION ALL SELECT 'speed_avg' AS column_name, count(DISTINCT speed_avg) AS "distinct" FROM rides_info UNION ALL SELECT 'speed_max' AS column_name, count(DISTINCT speed_max) AS "distinct" FROM rides_info UNION ALL SELECT 'stop_times' AS column_name, count(DISTINCT stop_times) AS "distinct" FROM rides_info UNION ALL SELECT 'distance' AS column_name, count(DISTINCT distance) AS "distinct" FROM rides_info UNION ALL SELECT 'refueling' AS column_name, count(DISTINCT refueling) AS "distinct" FROM rides_info UNION ALL SELECT 'user_ride_quality' AS column_name, count(DISTINCT user_ride_quality) AS "distinct" FROM rides_info UNION ALL SELECT 'deviation_normal' AS column_name, count(DISTINCT deviation_normal) AS "distinct" FROM rides_info
