-- Null cells per column and per table, with table sizes.
SELECT 'car_train' AS table_name, 'car_id' AS column_name, count(*) AS n_rows, count(*) - count(car_id) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'model' AS column_name, count(*) AS n_rows, count(*) - count(model) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'car_type' AS column_name, count(*) AS n_rows, count(*) - count(car_type) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'fuel_type' AS column_name, count(*) AS n_rows, count(*) - count(fuel_type) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'car_rating' AS column_name, count(*) AS n_rows, count(*) - count(car_rating) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'year_to_start' AS column_name, count(*) AS n_rows, count(*) - count(year_to_start) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'year_to_work' AS column_name, count(*) AS n_rows, count(*) - count(year_to_work) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'riders' AS column_name, count(*) AS n_rows, count(*) - count(riders) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'target_reg' AS column_name, count(*) AS n_rows, count(*) - count(target_reg) AS n_missing FROM car_train UNION ALL SELECT 'car_train' AS table_name, 'target_class' AS column_name, count(*) AS n_rows, count(*) - count(target_class) AS n_missing FROM car_train UNION ALL SELECT 'car_train', '*', count(*), (count(*) - count(car_id)) + (count(*) - count(model)) + (count(*) - count(car_type)) + (count(*) - count(fuel_type)) + (count(*) - count(car_rating)) + (count(*) - count(year_to_start)) + (count(*) - count(year_to_work)) + (count(*) - count(riders)) + (count(*) - count(target_reg)) + (count(*) - count(target_class)) FROM car_train UNION ALL SELECT 'car_test' AS table_name, 'car_id' AS column_name, count(*) AS n_rows, count(*) - count(car_id) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'model' AS column_name, count(*) AS n_rows, count(*) - count(model) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'car_type' AS column_name, count(*) AS n_rows, count(*) - count(car_type) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'fuel_type' AS column_name, count(*) AS n_rows, count(*) - count(fuel_type) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'car_rating' AS column_name, count(*) AS n_rows, count(*) - count(car_rating) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'year_to_start' AS column_name, count(*) AS n_rows, count(*) - count(year_to_start) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'year_to_work' AS column_name, count(*) AS n_rows, count(*) - count(year_to_work) AS n_missing FROM car_test UNION ALL SELECT 'car_test' AS table_name, 'riders' AS column_name, count(*) AS n_rows, count(*) - count(riders) AS n_missing FROM car_test UNION ALL SELECT 'car_test', '*', count(*), (count(*) - count(car_id)) + (count(*) - count(model)) + (count(*) - count(car_type)) + (count(*) - count(fuel_type)) + (count(*) - count(car_rating)) + (count(*) - count(year_to_start)) + (count(*) - count(year_to_work)) + (count(*) - count(riders)) FROM car_test UNION ALL SELECT 'rides_info' AS table_name, 'ride_id' AS column_name, count(*) AS n_rows, count(*) - count(ride_id) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'car_id' AS column_name, count(*) AS n_rows, count(*) - count(car_id) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'ride_date' AS column_name, count(*) AS n_rows, count(*) - count(ride_date) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'rating' AS column_name, count(*) AS n_rows, count(*) - count(rating) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'ride_duration' AS column_name, count(*) AS n_rows, count(*) - count(ride_duration) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'ride_cost' AS column_name, count(*) AS n_rows, count(*) - count(ride_cost) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'speed_avg' AS column_name, count(*) AS n_rows, count(*) - count(speed_avg) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'speed_max' AS column_name, count(*) AS n_rows, count(*) - count(speed_max) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'stop_times' AS column_name, count(*) AS n_rows, count(*) - count(stop_times) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'distance' AS column_name, count(*) AS n_rows, count(*) - count(distance) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'refueling' AS column_name, count(*) AS n_rows, count(*) - count(refueling) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'user_ride_quality' AS column_name, count(*) AS n_rows, count(*) - count(user_ride_quality) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info' AS table_name, 'deviation_normal' AS column_name, count(*) AS n_rows, count(*) - count(deviation_normal) AS n_missing FROM rides_info UNION ALL SELECT 'rides_info', '*', count(*), (count(*) - count(ride_id)) + (count(*) - count(user_id)) + (count(*) - count(car_id)) + (count(*) - count(ride_date)) + (count(*) - count(rating)) + (count(*) - count(ride_duration)) + (count(*) - count(ride_cost)) + (count(*) - count(speed_avg)) + (count(*) - count(speed_max)) + (count(*) - count(stop_times)) + (count(*) - count(distance)) + (count(*) - count(refueling)) + (count(*) - count(user_ride_quality)) + (count(*) - count(deviation_normal)) FROM rides_info UNION ALL SELECT 'driver_info' AS table_name, 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'age' AS column_name, count(*) AS n_rows, count(*) - count(age) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'user_rating' AS column_name, count(*) AS n_rows, count(*) - count(user_rating) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'user_rides' AS column_name, count(*) AS n_rows, count(*) - count(user_rides) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'user_time_accident' AS column_name, count(*) AS n_rows, count(*) - count(user_time_accident) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'sex' AS column_name, count(*) AS n_rows, count(*) - count(sex) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info' AS table_name, 'first_ride_date' AS column_name, count(*) AS n_rows, count(*) - count(first_ride_date) AS n_missing FROM driver_info UNION ALL SELECT 'driver_info', '*', count(*), (count(*) - count(user_id)) + (count(*) - count(age)) + (count(*) - count(user_rating)) + (count(*) - count(user_rides)) + (count(*) - count(user_time_accident)) + (count(*) - count(sex)) + (count(*) - count(first_ride_date)) FROM driver_info UNION ALL SELECT 'fix_info' AS table_name, 'car_id' AS column_name, count(*) AS n_rows, count(*) - count(car_id) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info' AS table_name, 'worker_id' AS column_name, count(*) AS n_rows, count(*) - count(worker_id) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info' AS table_name, 'fix_date' AS column_name, count(*) AS n_rows, count(*) - count(fix_date) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info' AS table_name, 'work_type' AS column_name, count(*) AS n_rows, count(*) - count(work_type) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info' AS table_name, 'destroy_degree' AS column_name, count(*) AS n_rows, count(*) - count(destroy_degree) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info' AS table_name, 'work_duration' AS column_name, count(*) AS n_rows, count(*) - count(work_duration) AS n_missing FROM fix_info UNION ALL SELECT 'fix_info', '*', count(*), (count(*) - count(car_id)) + (count(*) - count(worker_id)) + (count(*) - count(fix_date)) + (count(*) - count(work_type)) + (count(*) - count(destroy_degree)) + (count(*) - count(work_duration)) FROM fix_info
