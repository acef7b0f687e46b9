SELECT 'raw' AS table_schema, 'popular_people' AS table_name, 'BASE TABLE' AS table_type,
       count(*) - count(reason) AS n_rows
FROM parsed_lines
UNION ALL SELECT 'audit', 'rejected_lines', 'BASE TABLE', count(reason) FROM parsed_lines
