-- Out-of-fold accuracy of each classification run and its share of the total, to 7 places.
WITH runs AS (SELECT DISTINCT run_num, model FROM model_submits WHERE proba IS NOT NULL OR target_class IS NOT NULL),
t AS (SELECT DISTINCT car_id, target_class AS truth FROM car_train),
o AS (SELECT DISTINCT s.* FROM model_submits s JOIN runs USING (run_num, model) WHERE split = 'oof'),
a AS (SELECT run_num, model, avg(CASE WHEN o.target_class = t.truth THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM o JOIN t USING (car_id) GROUP BY ALL)
SELECT run_num, model, accuracy, round_even(accuracy / sum(accuracy) OVER (), 7) AS weight FROM a
