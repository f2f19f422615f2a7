-- Mean over the kept (run, model, fold) test sets, for cars present in every set.
WITH r AS (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND (run_num IN (12, 17) OR (run_num = 15 AND fold <> 2))),
s AS (SELECT run_num, model, fold, car_id, avg(target_reg) AS v FROM r GROUP BY ALL),
n AS (SELECT count(*) AS n_sets FROM (SELECT DISTINCT run_num, model, fold FROM r))
SELECT car_id, avg(v) AS target_reg, any_value(n.n_sets) AS n_sets FROM s, n
GROUP BY car_id HAVING count(*) = any_value(n.n_sets)
