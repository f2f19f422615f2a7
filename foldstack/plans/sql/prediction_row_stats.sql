-- Statistics across each car's run predictions.
WITH p AS (
  SELECT run_num, model, model || '_' || CAST(run_num AS VARCHAR) AS run, car_id, avg(target_reg) AS p
  FROM (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND ((run_num = 12 AND model = 'cb') OR (run_num = 15 AND model = 'lg') OR (run_num = 17 AND model = 'xg') OR (run_num = 21 AND model = 'rf') OR (run_num = 22 AND model = 'et')))
  GROUP BY ALL HAVING avg(target_reg) IS NOT NULL)
SELECT car_id, min(p) AS min_row, max(p) AS max_row, avg(p) AS mean_row, median(p) AS median_row,
       stddev_pop(p) AS std_row,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE skewness(p) END AS skew_row
FROM p GROUP BY car_id
