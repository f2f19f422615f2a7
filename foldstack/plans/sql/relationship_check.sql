WITH cars AS (SELECT car_id FROM car_train UNION SELECT car_id FROM car_test),
links AS (
    SELECT 'cars' AS parent, 'rides_info' AS child, 'car_id' AS key_column, car_id AS k, count(*) AS n
    FROM (SELECT DISTINCT * FROM rides_info) GROUP BY car_id
    UNION ALL
    SELECT 'driver_info', 'rides_info', 'user_id', user_id, count(*)
    FROM (SELECT DISTINCT * FROM rides_info) GROUP BY user_id
    UNION ALL
    SELECT 'cars', 'fix_info', 'car_id', car_id, count(*)
    FROM (SELECT DISTINCT * FROM fix_info) GROUP BY car_id),
parents AS (
    SELECT 'cars' AS parent, car_id AS k FROM cars
    UNION ALL SELECT DISTINCT 'driver_info', user_id FROM driver_info),
declared(parent, child, key_column) AS (
    VALUES ('cars', 'rides_info', 'car_id'), ('driver_info', 'rides_info', 'user_id'), ('cars', 'fix_info', 'car_id'))
SELECT d.parent, d.child, d.key_column,
       CAST(coalesce((SELECT sum(n) FROM links l WHERE l.parent = d.parent AND l.child = d.child), 0) AS BIGINT)
           AS child_rows,
       CAST(coalesce((SELECT sum(n) FROM links l WHERE l.parent = d.parent AND l.child = d.child
                      AND l.k NOT IN (SELECT k FROM parents p WHERE p.parent = d.parent)), 0) AS BIGINT) AS orphan_rows,
       (SELECT count(*) FROM links l WHERE l.parent = d.parent AND l.child = d.child
        AND l.k NOT IN (SELECT k FROM parents p WHERE p.parent = d.parent)) AS orphan_keys,
       (SELECT count(*) FROM parents p WHERE p.parent = d.parent) AS parent_keys,
       (SELECT count(*) FROM parents p WHERE p.parent = d.parent
        AND p.k NOT IN (SELECT k FROM links l WHERE l.parent = d.parent AND l.child = d.child)) AS childless_keys
FROM declared d
