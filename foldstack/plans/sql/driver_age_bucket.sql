-- Number of cuts 18, 25, 35, 45, 55, 65 strictly below the age.
SELECT user_id, age, CASE WHEN age IS NULL THEN NULL ELSE
  (age > 18)::INT + (age > 25)::INT + (age > 35)::INT + (age > 45)::INT + (age > 55)::INT + (age > 65)::INT END AS age_bucket
FROM driver_info
