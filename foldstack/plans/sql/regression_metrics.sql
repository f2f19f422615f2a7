-- Regression scores of stored out-of-fold predictions per run and fold, fold 0 = all.
WITH t AS (SELECT DISTINCT car_id, target_reg AS y FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND target_reg IS NOT NULL),
j AS (SELECT run_num, model, fold, y, CASE WHEN target_reg < 0 THEN 0 ELSE target_reg END AS p
      FROM o JOIN t USING (car_id) WHERE y IS NOT NULL),
k AS (SELECT * FROM j UNION ALL SELECT run_num, model, 0 AS fold, y, p FROM j)
SELECT run_num, model, fold, count(*) AS n, sqrt(avg(power(y - p, 2))) AS rmse, avg(abs(y - p)) AS mae,
       avg(power(y - p, 2)) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS r2,
       CASE WHEN min(y) > -1 THEN avg(power(ln(1 + y) - ln(1 + p), 2)) END AS msle,
       CASE WHEN var_pop(y) > 0 THEN 1 - var_pop(y - p) / var_pop(y) END AS explained_variance
FROM k GROUP BY ALL
