-- Sorted distinct breakdown classes numbered from 0.
SELECT target_class AS label, CAST(row_number() OVER (ORDER BY target_class) - 1 AS INTEGER) AS index
FROM (SELECT DISTINCT target_class FROM car_train WHERE target_class IS NOT NULL)
