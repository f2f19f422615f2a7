-- Mean and median of measures per (model, class) over every model x class cell, zeros when empty.
WITH t AS (SELECT DISTINCT * FROM car_train),
u AS (SELECT model, target_class, 'car_rating' AS measure, car_rating::DOUBLE AS x FROM t
      UNION ALL SELECT model, target_class, 'year_to_work', year_to_work::DOUBLE FROM t
      UNION ALL SELECT model, target_class, 'riders', riders::DOUBLE FROM t),
s AS (SELECT model, target_class, measure, avg(x) AS mean_value, median(x) AS median_value FROM u GROUP BY ALL),
g AS (SELECT m.model, c.target_class, ms.measure FROM (SELECT DISTINCT model FROM t) m,
      (SELECT DISTINCT target_class FROM t) c, (VALUES ('car_rating'), ('year_to_work'), ('riders')) ms(measure))
SELECT g.model, g.target_class, g.measure, coalesce(s.mean_value, 0.0) AS mean_value, coalesce(s.median_value, 0.0) AS median_value
FROM g LEFT JOIN s ON g.model IS NOT DISTINCT FROM s.model AND g.target_class IS NOT DISTINCT FROM s.target_class AND g.measure = s.measure
