-- Role of each car_train column from its type and name.
SELECT column_name, CASE WHEN column_name = 'car_id' THEN 'key'
                         WHEN column_name IN ('target_reg', 'target_class') THEN 'target'
                         WHEN column_type = 'VARCHAR' OR lower(column_name) LIKE 'mode\_%' ESCAPE '\' THEN 'categorical'
                         ELSE 'numeric' END AS role
FROM (DESCRIBE car_train)
