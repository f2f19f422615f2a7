-- Equal-width 30-bin histogram of each numeric ride column, empty bins included.
WITH u AS (SELECT * FROM (SELECT 'rating' AS column_name, rating::DOUBLE AS v FROM rides_info UNION ALL SELECT 'ride_duration' AS column_name, ride_duration::DOUBLE AS v FROM rides_info UNION ALL SELECT 'ride_cost' AS column_name, ride_cost::DOUBLE AS v FROM rides_info UNION ALL SELECT 'speed_avg' AS column_name, speed_avg::DOUBLE AS v FROM rides_info UNION ALL SELECT 'speed_max' AS column_name, speed_max::DOUBLE AS v FROM rides_info UNION ALL SELECT 'stop_times' AS column_name, stop_times::DOUBLE AS v FROM rides_info UNION ALL SELECT 'distance' AS column_name, distance::DOUBLE AS v FROM rides_info UNION ALL SELECT 'refueling' AS column_name, refueling::DOUBLE AS v FROM rides_info UNION ALL SELECT 'user_ride_quality' AS column_name, user_ride_quality::DOUBLE AS v FROM rides_info UNION ALL SELECT 'deviation_normal' AS column_name, deviation_normal::DOUBLE AS v FROM rides_info) WHERE v IS NOT NULL),
l AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM u GROUP BY ALL),
b AS (SELECT u.column_name, CASE WHEN l.hi = l.lo THEN 0 ELSE
        (SELECT max(k) FROM range(0, 30) r(k) WHERE l.lo + k * ((l.hi - l.lo) / 30) <= u.v) END AS bin
      FROM u JOIN l USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, k AS bin FROM l, range(0, 30) r(k))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 30) AS lo_edge, lo + (g.bin + 1) * ((hi - lo) / 30) AS hi_edge,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
