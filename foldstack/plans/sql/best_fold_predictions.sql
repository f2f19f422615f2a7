WITH runs AS (
    SELECT run_num, model, count(target_reg) > 0 AS regression FROM model_submits GROUP BY run_num, model),
truth AS (SELECT DISTINCT car_id, target_reg AS y, target_class AS label FROM car_train),
held AS (
    SELECT DISTINCT run_num, model, fold, car_id, target_reg, target_class FROM model_submits WHERE split = 'oof'),
scores AS (
    SELECT run_num, model, fold, regression,
           CASE WHEN regression THEN sqrt(avg(power(greatest(h.target_reg, 0) - y, 2)))
                ELSE avg(CASE WHEN h.target_class = label THEN 1.0 ELSE 0.0 END) END AS score
    FROM held h JOIN truth USING (car_id) JOIN runs USING (run_num, model)
    WHERE NOT regression OR h.target_reg IS NOT NULL
    GROUP BY run_num, model, fold, regression),
best AS (
    SELECT run_num, model, fold, score FROM scores
    QUALIFY row_number() OVER (PARTITION BY run_num, model
                               ORDER BY CASE WHEN regression THEN score ELSE -score END, fold) = 1)
SELECT DISTINCT run_num, model, car_id, fold, score, target_reg, target_class
FROM model_submits JOIN best USING (run_num, model, fold)
WHERE split = 'test'
