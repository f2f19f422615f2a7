-- Difference and ratio of every ordered pair of runs' predictions per car.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL)
SELECT car_id, a.run AS run_a, b.run AS run_b, a.p - b.p AS dif,
       CASE WHEN b.p = 0 THEN NULL ELSE a.p / b.p END AS div
FROM p a JOIN p b USING (car_id)
