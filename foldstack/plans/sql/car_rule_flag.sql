-- car_id for old business cars or well-rated cars of the listed models, else '-1'.
SELECT car_id, CASE WHEN (year_to_start < 2015 AND car_type = 'business')
                     OR (car_rating > 3 AND model IN ('Arvo Lumen', 'Kestra Vale', 'Toveri Kompakt', 'Pexo Mini'))
                    THEN car_id ELSE '-1' END AS result
FROM (SELECT DISTINCT * FROM (SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_train UNION ALL SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_test))
