-- Training cars plus test cars labelled by run cb 12's mean test prediction.
WITH p AS (SELECT car_id, avg(target_reg) AS target_reg FROM (SELECT DISTINCT * FROM model_submits
           WHERE split = 'test' AND run_num = 12 AND model = 'cb') GROUP BY car_id)
SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders, target_reg, false AS is_pseudo
FROM (SELECT DISTINCT * FROM car_train)
UNION ALL
SELECT c.car_id, c.model, c.car_type, c.fuel_type, c.car_rating, c.year_to_start, c.year_to_work, c.riders, p.target_reg, true
FROM car_test c LEFT JOIN p USING (car_id)
