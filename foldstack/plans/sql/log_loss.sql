-- Mean negative log of the normalised probability of the true class, and its exponential.
WITH t AS (SELECT DISTINCT car_id, target_class AS truth FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND proba IS NOT NULL AND proba.battery_fault IS NOT NULL AND proba.brake_wear IS NOT NULL AND proba.cooling_leak IS NOT NULL AND proba.engine_knock IS NOT NULL AND proba.gearbox_slip IS NOT NULL AND proba.ignition_miss IS NOT NULL AND proba.sensor_error IS NOT NULL AND proba.steering_pull IS NOT NULL AND proba.suspension_noise IS NOT NULL),
j AS (SELECT run_num, model, (proba.battery_fault + proba.brake_wear + proba.cooling_leak + proba.engine_knock + proba.gearbox_slip + proba.ignition_miss + proba.sensor_error + proba.steering_pull + proba.suspension_noise) AS tot, CASE truth WHEN 'battery_fault' THEN proba.battery_fault WHEN 'brake_wear' THEN proba.brake_wear WHEN 'cooling_leak' THEN proba.cooling_leak WHEN 'engine_knock' THEN proba.engine_knock WHEN 'gearbox_slip' THEN proba.gearbox_slip WHEN 'ignition_miss' THEN proba.ignition_miss WHEN 'sensor_error' THEN proba.sensor_error WHEN 'steering_pull' THEN proba.steering_pull WHEN 'suspension_noise' THEN proba.suspension_noise END AS v FROM o JOIN t USING (car_id))
SELECT run_num, model, count(*) AS n, avg(-ln(greatest(v / tot, 1e-15))) AS log_loss,
       exp(avg(-ln(greatest(v / tot, 1e-15)))) AS perplexity
FROM j WHERE tot <> 0 AND v IS NOT NULL GROUP BY ALL
