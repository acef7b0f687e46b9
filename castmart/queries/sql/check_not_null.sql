SELECT 'name' AS column_name, * FROM raw_people WHERE name IS NULL
UNION ALL SELECT 'gender', * FROM raw_people WHERE gender IS NULL
UNION ALL SELECT 'popularity', * FROM raw_people WHERE popularity IS NULL
