-- Canonical Latin spelling and either-alphabet pattern of each model text.
SELECT model, translate(model, 'АЕКМНОРСТУХВаекмнорстухв', 'AEKMHOPCTYXBaekmhopctyxb') AS canonical,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(model, '[AaАа]', '[АA]', 'g'), '[EeЕе]', '[ЕE]', 'g'), '[KkКк]', '[КK]', 'g'), '[MmМм]', '[МM]', 'g'), '[HhНн]', '[НH]', 'g'), '[OoОо]', '[ОO]', 'g'), '[PpРр]', '[РP]', 'g'), '[CcСс]', '[СC]', 'g'), '[TtТт]', '[ТT]', 'g'), '[YyУу]', '[УY]', 'g'), '[XxХх]', '[ХX]', 'g'), '[BbВв]', '[ВB]', 'g') AS pattern, count(DISTINCT car_id) AS n_cars
FROM (SELECT DISTINCT * FROM (SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_train UNION ALL SELECT car_id, model, car_type, fuel_type, car_rating, year_to_start, year_to_work, riders FROM car_test)) WHERE model IS NOT NULL GROUP BY model
