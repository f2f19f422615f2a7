-- Average-tie rank of run cb 12's test predictions over the number of distinct values.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND (run_num = 12 AND model = 'cb'))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL)
SELECT car_id, (rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0)
       / (SELECT count(DISTINCT p) FROM p) AS rank_ratio FROM p
