-- Accuracy and F1 averages of stored out-of-fold labels per run and fold, fold 0 = all.
WITH t AS (SELECT DISTINCT car_id, target_class AS truth FROM car_train),
o AS (SELECT DISTINCT * FROM model_submits WHERE split = 'oof' AND proba IS NOT NULL),
j0 AS (SELECT run_num, model, fold, truth, target_class AS pred FROM o JOIN t USING (car_id)),
j AS (SELECT * FROM j0 UNION ALL SELECT run_num, model, 0 AS fold, truth, pred FROM j0),
acc AS (SELECT run_num, model, fold, count(*) AS n,
               avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS accuracy FROM j GROUP BY ALL),
lab AS (SELECT DISTINCT run_num, model, fold, truth AS label FROM j WHERE truth IS NOT NULL
        UNION SELECT DISTINCT run_num, model, fold, pred FROM j WHERE pred IS NOT NULL),
pl AS (SELECT l.run_num, l.model, l.fold, l.label,
              count(*) FILTER (WHERE j.truth = l.label) AS t,
              count(*) FILTER (WHERE j.pred = l.label) AS p,
              count(*) FILTER (WHERE j.truth = l.label AND j.pred = l.label) AS tp
       FROM lab l JOIN j ON j.run_num = l.run_num AND j.model = l.model AND j.fold = l.fold GROUP BY ALL),
f AS (SELECT *, CASE WHEN p > 0 THEN tp / p ELSE 0 END AS pr, CASE WHEN t > 0 THEN tp / t ELSE 0 END AS rc FROM pl),
g AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM f),
agg AS (SELECT run_num, model, fold, avg(f1) AS f1_macro,
               sum(tp) AS stp, sum(p - tp) AS sfp, sum(t - tp) AS sfn,
               CASE WHEN sum(t) > 0 THEN sum(f1 * t) / sum(t) ELSE 0 END AS f1_weighted
        FROM g GROUP BY ALL),
m AS (SELECT *, CASE WHEN stp + sfp > 0 THEN stp / (stp + sfp) ELSE 0 END AS mp,
             CASE WHEN stp + sfn > 0 THEN stp / (stp + sfn) ELSE 0 END AS mr FROM agg)
SELECT a.run_num, a.model, a.fold, a.n, a.accuracy, m.f1_macro,
       CASE WHEN m.mp + m.mr > 0 THEN 2 * m.mp * m.mr / (m.mp + m.mr) ELSE 0 END AS f1_micro, m.f1_weighted
FROM acc a JOIN m USING (run_num, model, fold)
