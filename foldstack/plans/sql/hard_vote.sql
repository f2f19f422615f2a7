-- Majority label per test car over runs 31, 33 and 34, with two tie rules.
WITH v AS (SELECT DISTINCT * FROM model_submits WHERE split = 'test' AND run_num IN (31, 33, 34) AND target_class IS NOT NULL),
c AS (SELECT car_id, target_class, count(*) AS n,
             min(lpad(CAST(run_num AS VARCHAR), 10, '0') || '|' || model || '|' || lpad(CAST(fold AS VARCHAR), 10, '0')) AS first_vote
      FROM v GROUP BY ALL),
t AS (SELECT *, max(n) OVER (PARTITION BY car_id) AS top FROM c)
SELECT car_id, max(top) AS top_votes,
       min(target_class) FILTER (WHERE n = top) AS vote_smallest,
       arg_min(target_class, first_vote) FILTER (WHERE n = top) AS vote_first
FROM t GROUP BY car_id
