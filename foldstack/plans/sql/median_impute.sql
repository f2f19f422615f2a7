-- Test car ratings with nulls filled by the exact median of distinct training cars.
SELECT car_id, coalesce(car_rating, (SELECT median(car_rating) FROM (SELECT DISTINCT * FROM car_train))) AS car_rating
FROM car_test
