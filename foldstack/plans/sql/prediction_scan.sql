-- Distinct test rows of runs 12, 15 (fold 2 excluded) and 17.
SELECT DISTINCT * FROM model_submits
WHERE split = 'test' AND (run_num IN (12, 17) OR (run_num = 15 AND fold <> 2))
