-- Test predictions blended with weights proportional to 1 / out-of-fold RMSE.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL),
t AS (SELECT DISTINCT car_id, target_reg AS y FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND target_reg IS NOT NULL AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et'))),
e AS (SELECT model || '_' || CAST(run_num AS VARCHAR) AS run,
             sqrt(avg(power(y - CASE WHEN target_reg < 0 THEN 0 ELSE target_reg END, 2))) AS rmse
      FROM o JOIN t USING (car_id) WHERE y IS NOT NULL GROUP BY ALL),
w AS (SELECT run, (1 / rmse) / sum(1 / rmse) OVER () AS w FROM e)
SELECT car_id, sum(w * p) / sum(w) AS target_reg FROM p JOIN w USING (run) GROUP BY car_id
