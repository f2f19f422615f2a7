-- Mean over the listed regression runs of each run's mean test prediction per car.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL)
SELECT car_id, avg(p) AS target_reg, count(*) AS n_runs FROM p GROUP BY car_id
