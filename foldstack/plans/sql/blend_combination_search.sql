-- RMSE of the mean of every combination of five runs, over the cars that all five predicted.
WITH r(run_num, model, bit, name) AS (VALUES (12, 'cb', 1, 'cb_12'), (22, 'et', 2, 'et_22'), (15, 'lg', 4, 'lg_15'),
                                             (21, 'rf', 8, 'rf_21'), (17, 'xg', 16, 'xg_17')),
s AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND target_reg IS NOT NULL),
p AS (SELECT s.car_id, r.bit, r.name, avg(greatest(s.target_reg, 0)) AS p
      FROM s JOIN r USING (run_num, model) GROUP BY ALL),
full_cars AS (SELECT car_id FROM p GROUP BY car_id HAVING count(*) = 5),
t AS (SELECT DISTINCT car_id, target_reg AS y FROM car_train WHERE target_reg IS NOT NULL),
m AS (SELECT unnest(range(1, 32)) AS mask),
b AS (SELECT m.mask, p.car_id, any_value(t.y) AS y, avg(p.p) AS blend, count(*) AS n_runs,
             string_agg(p.name, '+' ORDER BY p.name) AS combination
      FROM m JOIN p ON m.mask & p.bit > 0 JOIN full_cars USING (car_id) JOIN t ON t.car_id = p.car_id
      GROUP BY m.mask, p.car_id),
e AS (SELECT combination, CAST(n_runs AS INTEGER) AS n_runs, count(*) AS n_cars, sqrt(avg((y - blend) * (y - blend))) AS rmse
      FROM b GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY rmse, n_runs, combination) AS INTEGER) AS rank FROM e
