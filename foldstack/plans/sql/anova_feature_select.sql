-- One-way ANOVA F of each numeric car column against the class; top 2 selected.
WITH t AS (SELECT DISTINCT * FROM car_train),
u AS (SELECT 'car_rating' AS feature, target_class AS g, car_rating::DOUBLE AS x FROM t
      UNION ALL SELECT 'year_to_start', target_class, year_to_start::DOUBLE FROM t
      UNION ALL SELECT 'year_to_work', target_class, year_to_work::DOUBLE FROM t
      UNION ALL SELECT 'riders', target_class, riders::DOUBLE FROM t),
v AS (SELECT * FROM u WHERE x IS NOT NULL),
pg AS (SELECT feature, g, count(*) AS n, avg(x) AS m, var_pop(x) AS vp FROM v GROUP BY ALL),
tot AS (SELECT feature, sum(n) AS nn, count(*) AS k, sum(n * m) / sum(n) AS mean FROM pg GROUP BY ALL),
f AS (SELECT pg.feature, any_value(nn) AS nn, any_value(k) AS k, sum(n * power(m - mean, 2)) AS ssb, sum(n * vp) AS ssw
      FROM pg JOIN tot USING (feature) GROUP BY ALL),
fv AS (SELECT feature, CASE WHEN ssw / (nn - k) <> 0 AND k > 1 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END AS f_value FROM f)
SELECT feature, f_value, CAST(row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature) <= 2 AS selected
FROM fv
