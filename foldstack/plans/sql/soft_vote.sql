-- Class with the largest summed probability per test car over runs 31, 33 and 34.
WITH r AS (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND run_num IN (31, 33, 34) AND proba IS NOT NULL),
s AS (SELECT car_id, count(*) AS n_rows, sum(proba.battery_fault) AS battery_fault, sum(proba.brake_wear) AS brake_wear, sum(proba.cooling_leak) AS cooling_leak, sum(proba.engine_knock) AS engine_knock, sum(proba.gearbox_slip) AS gearbox_slip, sum(proba.ignition_miss) AS ignition_miss, sum(proba.sensor_error) AS sensor_error, sum(proba.steering_pull) AS steering_pull, sum(proba.suspension_noise) AS suspension_noise FROM r GROUP BY car_id),
u AS (UNPIVOT s ON battery_fault, brake_wear, cooling_leak, engine_knock, gearbox_slip, ignition_miss, sensor_error, steering_pull, suspension_noise INTO NAME cls VALUE v)
SELECT car_id, first(cls ORDER BY v DESC, cls) AS target_class, max(v) AS proba_sum, any_value(n_rows) AS n_rows
FROM u GROUP BY car_id
