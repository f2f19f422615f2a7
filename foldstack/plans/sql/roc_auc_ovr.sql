-- Exact one-vs-rest ROC AUC (ties one half) per run and fold: macro, micro, weighted.
WITH t AS (SELECT DISTINCT car_id, target_class AS truth FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND proba IS NOT NULL AND proba.battery_fault IS NOT NULL AND proba.brake_wear IS NOT NULL AND proba.cooling_leak IS NOT NULL AND proba.engine_knock IS NOT NULL AND proba.gearbox_slip IS NOT NULL AND proba.ignition_miss IS NOT NULL AND proba.sensor_error IS NOT NULL AND proba.steering_pull IS NOT NULL AND proba.suspension_noise IS NOT NULL),
j AS (SELECT o.*, t.truth FROM o JOIN t USING (car_id)),
k AS (SELECT * FROM j UNION ALL SELECT * REPLACE (0 AS fold) FROM j),
u AS (SELECT run_num, model, fold, car_id, truth, 'battery_fault' AS cls, proba.battery_fault AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'brake_wear' AS cls, proba.brake_wear AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'cooling_leak' AS cls, proba.cooling_leak AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'engine_knock' AS cls, proba.engine_knock AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'gearbox_slip' AS cls, proba.gearbox_slip AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'ignition_miss' AS cls, proba.ignition_miss AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'sensor_error' AS cls, proba.sensor_error AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'steering_pull' AS cls, proba.steering_pull AS s FROM k UNION ALL SELECT run_num, model, fold, car_id, truth, 'suspension_noise' AS cls, proba.suspension_noise AS s FROM k),
r AS (SELECT *, CASE WHEN truth = cls THEN 1 ELSE 0 END AS pos,
             rank() OVER (PARTITION BY run_num, model, fold, cls ORDER BY s)
             + (count(*) OVER (PARTITION BY run_num, model, fold, cls, s) - 1) / 2.0 AS rk,
             rank() OVER (PARTITION BY run_num, model, fold ORDER BY s)
             + (count(*) OVER (PARTITION BY run_num, model, fold, s) - 1) / 2.0 AS rk_all
      FROM u),
pc AS (SELECT run_num, model, fold, cls, sum(pos) AS np, count(*) - sum(pos) AS nn, sum(rk * pos) AS rs FROM r GROUP BY ALL),
pa AS (SELECT run_num, model, fold, sum(pos) AS np, count(*) - sum(pos) AS nn, sum(rk_all * pos) AS rs FROM r GROUP BY ALL),
ac AS (SELECT *, (rs - np * (np + 1) / 2.0) / (np * nn) AS auc FROM pc WHERE np > 0 AND nn > 0),
mac AS (SELECT run_num, model, fold, avg(auc) AS auc_macro, sum(auc * np) / sum(np) AS auc_weighted FROM ac GROUP BY ALL),
mic AS (SELECT run_num, model, fold, CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc_micro FROM pa),
n AS (SELECT run_num, model, fold, count(*) AS n FROM k GROUP BY ALL)
SELECT n.run_num, n.model, n.fold, n.n, mac.auc_macro, mic.auc_micro, mac.auc_weighted
FROM n LEFT JOIN mac USING (run_num, model, fold) LEFT JOIN mic USING (run_num, model, fold)
