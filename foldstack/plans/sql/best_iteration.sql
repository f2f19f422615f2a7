-- Per run: steps, best step and loss, and the step where patience-5 early stopping halts.
WITH s AS (SELECT DISTINCT * FROM fit_history),
v AS (SELECT run_id, count(valid_loss) > 0 AS hv FROM s GROUP BY run_id),
c AS (SELECT s.*, CASE WHEN v.hv THEN valid_loss ELSE train_loss END AS loss FROM s JOIN v USING (run_id)),
m AS (SELECT *, row_number() OVER w AS pos,
             min(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY step)),
i AS (SELECT *, loss IS NOT NULL AND (prev_min IS NULL OR loss < prev_min) AS imp FROM m),
l AS (SELECT *, max(CASE WHEN imp THEN pos END) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i)
SELECT run_id, count(*) AS n_steps, CAST(max(CASE WHEN imp THEN step END) AS INTEGER) AS best_step,
       arg_max(loss, step) FILTER (WHERE imp) AS best_loss,
       CAST(min(CASE WHEN pos - last_imp = 5 THEN step END) AS INTEGER) AS stop_step
FROM l GROUP BY run_id
