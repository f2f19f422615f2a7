-- Distinct workers and work types, the most frequent type and the record count per car.
WITH f AS (SELECT DISTINCT * FROM fix_info),
c AS (SELECT car_id, work_type, count(*) AS n FROM f WHERE work_type IS NOT NULL GROUP BY ALL),
m AS (SELECT car_id, first(work_type ORDER BY n DESC, work_type) AS mode_work_type FROM c GROUP BY ALL)
SELECT car_id, count(DISTINCT worker_id) AS nunique_worker_id, count(DISTINCT work_type) AS nunique_work_type,
       any_value(m.mode_work_type) AS mode_work_type, count(*) AS total_count
FROM f LEFT JOIN m USING (car_id) GROUP BY car_id
