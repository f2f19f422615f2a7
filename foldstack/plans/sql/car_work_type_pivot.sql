-- Count and min / max / mean of damage and duration per car and work type, zeros when absent.
WITH f AS (SELECT DISTINCT * FROM fix_info),
s AS (SELECT car_id, work_type, count(*) AS fix_count, min(destroy_degree) AS a1, max(destroy_degree) AS a2, avg(destroy_degree) AS a3,
             min(work_duration) AS b1, max(work_duration) AS b2, avg(work_duration) AS b3 FROM f GROUP BY ALL),
g AS (SELECT c.car_id, w.work_type FROM (SELECT DISTINCT car_id FROM f) c, (SELECT DISTINCT work_type FROM f WHERE work_type IS NOT NULL) w)
SELECT g.car_id, g.work_type, coalesce(fix_count, 0) AS fix_count,
       coalesce(a1, 0.0) AS destroy_degree_min, coalesce(a2, 0.0) AS destroy_degree_max, coalesce(a3, 0.0) AS destroy_degree_mean,
       coalesce(b1, 0.0) AS work_duration_min, coalesce(b2, 0.0) AS work_duration_max, coalesce(b3, 0.0) AS work_duration_mean
FROM g LEFT JOIN s USING (car_id, work_type)
