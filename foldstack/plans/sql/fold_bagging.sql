-- Per run and test car: folds present, mean value and most frequent label (ties smallest).
WITH r AS (SELECT DISTINCT * FROM model_submits WHERE split = 'test'),
b AS (SELECT run_num, model, car_id, count(DISTINCT fold) AS n_folds, avg(target_reg) AS target_reg FROM r GROUP BY ALL),
c AS (SELECT run_num, model, car_id, target_class, count(*) AS n FROM r WHERE target_class IS NOT NULL GROUP BY ALL),
m AS (SELECT run_num, model, car_id, first(target_class ORDER BY n DESC, target_class) AS target_class FROM c GROUP BY ALL)
SELECT b.run_num, b.model, b.car_id, b.n_folds, b.target_reg, m.target_class
FROM b LEFT JOIN m USING (run_num, model, car_id)
