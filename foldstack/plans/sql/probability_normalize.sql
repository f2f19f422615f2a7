-- Each stored probability divided by the sum of its row's non-null probabilities.
WITH r AS (SELECT DISTINCT * FROM model_submits WHERE proba IS NOT NULL),
u AS (SELECT run_num, model, fold, split, car_id, unnest(map_entries(map(['battery_fault', 'brake_wear', 'cooling_leak', 'engine_knock', 'gearbox_slip', 'ignition_miss', 'sensor_error', 'steering_pull', 'suspension_noise'], [proba.battery_fault, proba.brake_wear, proba.cooling_leak, proba.engine_knock, proba.gearbox_slip, proba.ignition_miss, proba.sensor_error, proba.steering_pull, proba.suspension_noise]))) AS e FROM r)
SELECT run_num, model, fold, split, car_id, e.key AS class,
       CASE WHEN e.value IS NOT NULL AND sum(e.value) OVER w <> 0 THEN e.value / sum(e.value) OVER w END AS proba_norm
FROM u WINDOW w AS (PARTITION BY run_num, model, fold, split, car_id)
