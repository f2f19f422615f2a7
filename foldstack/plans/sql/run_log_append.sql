-- Per regression run and fold: RMSE of clipped out-of-fold predictions; fold 0 = mean of folds.
WITH t AS (SELECT DISTINCT car_id, target_reg AS y FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND target_reg IS NOT NULL),
f AS (SELECT run_num, model, fold, sqrt(avg(power(y - CASE WHEN target_reg < 0 THEN 0 ELSE target_reg END, 2))) AS s,
             count(*) AS n FROM o JOIN t USING (car_id) WHERE y IS NOT NULL GROUP BY ALL)
SELECT run_num AS num, model AS mdl, fold, s AS mdl_score, n FROM f
UNION ALL SELECT run_num, model, 0, avg(s), sum(n) FROM f GROUP BY ALL
