-- AUC-mu: mean over class pairs of the exact AUC of score differences.
WITH t AS (SELECT DISTINCT car_id, target_class AS truth FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND proba IS NOT NULL AND proba.battery_fault IS NOT NULL AND proba.brake_wear IS NOT NULL AND proba.cooling_leak IS NOT NULL AND proba.engine_knock IS NOT NULL AND proba.gearbox_slip IS NOT NULL AND proba.ignition_miss IS NOT NULL AND proba.sensor_error IS NOT NULL AND proba.steering_pull IS NOT NULL AND proba.suspension_noise IS NOT NULL),
j AS (SELECT o.*, t.truth FROM o JOIN t USING (car_id)),
u AS (SELECT run_num, model, 'battery_fault' AS ci, 'brake_wear' AS cj, proba.battery_fault - proba.brake_wear AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'brake_wear') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'cooling_leak' AS cj, proba.battery_fault - proba.cooling_leak AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'cooling_leak') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'engine_knock' AS cj, proba.battery_fault - proba.engine_knock AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'engine_knock') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'gearbox_slip' AS cj, proba.battery_fault - proba.gearbox_slip AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'gearbox_slip') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'ignition_miss' AS cj, proba.battery_fault - proba.ignition_miss AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'ignition_miss') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'sensor_error' AS cj, proba.battery_fault - proba.sensor_error AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'sensor_error') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'steering_pull' AS cj, proba.battery_fault - proba.steering_pull AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'steering_pull') UNION ALL SELECT run_num, model, 'battery_fault' AS ci, 'suspension_noise' AS cj, proba.battery_fault - proba.suspension_noise AS d, CASE WHEN truth = 'battery_fault' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('battery_fault', 'suspension_noise') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'cooling_leak' AS cj, proba.brake_wear - proba.cooling_leak AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'cooling_leak') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'engine_knock' AS cj, proba.brake_wear - proba.engine_knock AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'engine_knock') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'gearbox_slip' AS cj, proba.brake_wear - proba.gearbox_slip AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'gearbox_slip') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'ignition_miss' AS cj, proba.brake_wear - proba.ignition_miss AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'ignition_miss') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'sensor_error' AS cj, proba.brake_wear - proba.sensor_error AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'sensor_error') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'steering_pull' AS cj, proba.brake_wear - proba.steering_pull AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'steering_pull') UNION ALL SELECT run_num, model, 'brake_wear' AS ci, 'suspension_noise' AS cj, proba.brake_wear - proba.suspension_noise AS d, CASE WHEN truth = 'brake_wear' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('brake_wear', 'suspension_noise') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'engine_knock' AS cj, proba.cooling_leak - proba.engine_knock AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'engine_knock') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'gearbox_slip' AS cj, proba.cooling_leak - proba.gearbox_slip AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'gearbox_slip') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'ignition_miss' AS cj, proba.cooling_leak - proba.ignition_miss AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'ignition_miss') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'sensor_error' AS cj, proba.cooling_leak - proba.sensor_error AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'sensor_error') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'steering_pull' AS cj, proba.cooling_leak - proba.steering_pull AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'steering_pull') UNION ALL SELECT run_num, model, 'cooling_leak' AS ci, 'suspension_noise' AS cj, proba.cooling_leak - proba.suspension_noise AS d, CASE WHEN truth = 'cooling_leak' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('cooling_leak', 'suspension_noise') UNION ALL SELECT run_num, model, 'engine_knock' AS ci, 'gearbox_slip' AS cj, proba.engine_knock - proba.gearbox_slip AS d, CASE WHEN truth = 'engine_knock' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('engine_knock', 'gearbox_slip') UNION ALL SELECT run_num, model, 'engine_knock' AS ci, 'ignition_miss' AS cj, proba.engine_knock - proba.ignition_miss AS d, CASE WHEN truth = 'engine_knock' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('engine_knock', 'ignition_miss') UNION ALL SELECT run_num, model, 'engine_knock' AS ci, 'sensor_error' AS cj, proba.engine_knock - proba.sensor_error AS d, CASE WHEN truth = 'engine_knock' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('engine_knock', 'sensor_error') UNION ALL SELECT run_num, model, 'engine_knock' AS ci, 'steering_pull' AS cj, proba.engine_knock - proba.steering_pull AS d, CASE WHEN truth = 'engine_knock' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('engine_knock', 'steering_pull') UNION ALL SELECT run_num, model, 'engine_knock' AS ci, 'suspension_noise' AS cj, proba.engine_knock - proba.suspension_noise AS d, CASE WHEN truth = 'engine_knock' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('engine_knock', 'suspension_noise') UNION ALL SELECT run_num, model, 'gearbox_slip' AS ci, 'ignition_miss' AS cj, proba.gearbox_slip - proba.ignition_miss AS d, CASE WHEN truth = 'gearbox_slip' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('gearbox_slip', 'ignition_miss') UNION ALL SELECT run_num, model, 'gearbox_slip' AS ci, 'sensor_error' AS cj, proba.gearbox_slip - proba.sensor_error AS d, CASE WHEN truth = 'gearbox_slip' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('gearbox_slip', 'sensor_error') UNION ALL SELECT run_num, model, 'gearbox_slip' AS ci, 'steering_pull' AS cj, proba.gearbox_slip - proba.steering_pull AS d, CASE WHEN truth = 'gearbox_slip' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('gearbox_slip', 'steering_pull') UNION ALL SELECT run_num, model, 'gearbox_slip' AS ci, 'suspension_noise' AS cj, proba.gearbox_slip - proba.suspension_noise AS d, CASE WHEN truth = 'gearbox_slip' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('gearbox_slip', 'suspension_noise') UNION ALL SELECT run_num, model, 'ignition_miss' AS ci, 'sensor_error' AS cj, proba.ignition_miss - proba.sensor_error AS d, CASE WHEN truth = 'ignition_miss' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('ignition_miss', 'sensor_error') UNION ALL SELECT run_num, model, 'ignition_miss' AS ci, 'steering_pull' AS cj, proba.ignition_miss - proba.steering_pull AS d, CASE WHEN truth = 'ignition_miss' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('ignition_miss', 'steering_pull') UNION ALL SELECT run_num, model, 'ignition_miss' AS ci, 'suspension_noise' AS cj, proba.ignition_miss - proba.suspension_noise AS d, CASE WHEN truth = 'ignition_miss' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('ignition_miss', 'suspension_noise') UNION ALL SELECT run_num, model, 'sensor_error' AS ci, 'steering_pull' AS cj, proba.sensor_error - proba.steering_pull AS d, CASE WHEN truth = 'sensor_error' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('sensor_error', 'steering_pull') UNION ALL SELECT run_num, model, 'sensor_error' AS ci, 'suspension_noise' AS cj, proba.sensor_error - proba.suspension_noise AS d, CASE WHEN truth = 'sensor_error' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('sensor_error', 'suspension_noise') UNION ALL SELECT run_num, model, 'steering_pull' AS ci, 'suspension_noise' AS cj, proba.steering_pull - proba.suspension_noise AS d, CASE WHEN truth = 'steering_pull' THEN 1 ELSE 0 END AS pos FROM j WHERE truth IN ('steering_pull', 'suspension_noise')),
r AS (SELECT *, rank() OVER (PARTITION BY run_num, model, ci, cj ORDER BY d)
                + (count(*) OVER (PARTITION BY run_num, model, ci, cj, d) - 1) / 2.0 AS rk FROM u),
pc AS (SELECT run_num, model, ci, cj, sum(pos) AS np, count(*) - sum(pos) AS nn, sum(rk * pos) AS rs FROM r GROUP BY ALL)
SELECT run_num, model, avg((rs - np * (np + 1) / 2.0) / (np * nn)) AS auc_mu, count(*) AS n_pairs
FROM pc WHERE np > 0 AND nn > 0 GROUP BY ALL
