-- Mean over runs of each run's average-tie percentile rank of its test predictions.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL),
r AS (SELECT car_id, (rank() OVER (PARTITION BY run ORDER BY p) + (count(*) OVER (PARTITION BY run, p) - 1) / 2.0)
              / count(*) OVER (PARTITION BY run) AS pr FROM p)
SELECT car_id, avg(pr) AS rank_mean FROM r GROUP BY car_id
