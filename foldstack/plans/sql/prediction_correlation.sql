-- Pearson correlation of every ordered pair of runs over the cars both predict.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL)
SELECT a.run AS run_a, b.run AS run_b,
       CASE WHEN count(*) >= 2 AND var_pop(a.p) > 0 AND var_pop(b.p) > 0 THEN corr(a.p, b.p) END AS corr,
       count(*) AS n
FROM p a JOIN p b USING (car_id) GROUP BY ALL
