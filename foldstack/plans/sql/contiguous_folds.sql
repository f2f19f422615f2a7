-- Training cars in the order of their keys, cut into five consecutive folds.
WITH c AS (SELECT car_id, row_number() OVER (ORDER BY car_id) - 1 AS position, count(*) OVER () AS n
           FROM (SELECT DISTINCT car_id FROM car_train))
SELECT car_id, position, CAST(CASE WHEN position < (n % 5) * (n // 5 + 1) THEN position // (n // 5 + 1)
    ELSE n % 5 + (position - (n % 5) * (n // 5 + 1)) // (n // 5) END + 1 AS INTEGER) AS fold
FROM c
