SELECT column_name, column_type, (SELECT count(*) FROM raw_people) AS n_rows
FROM (VALUES ('name', 'string'), ('gender', 'int'), ('known_for_department', 'string'),
             ('original_name', 'string'), ('popularity', 'double')) AS t (column_name, column_type)
