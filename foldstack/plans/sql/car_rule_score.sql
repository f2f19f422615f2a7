-- First matching rule per car.
SELECT car_id, CASE WHEN model = 'Halcyra Sedan' AND car_rating > 3 THEN 0.0
                    WHEN model = 'Halcyra Sedan' AND fuel_type = 'petrol' THEN 1.0
                    WHEN model = 'Halcyra Sedan' THEN NULL
                    WHEN year_to_start IN (2015, 2016, 2017) OR car_rating > 4 THEN round_even(car_rating - 4.5, 3) * 10
                    ELSE 3.0 END AS score
FROM (SELECT DISTINCT * FROM (SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_train UNION ALL SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_test))
