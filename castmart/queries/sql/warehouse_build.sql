SELECT 'raw' AS table_schema, 'popular_people' AS table_name, 'BASE TABLE' AS table_type,
       count(*) AS n_rows
FROM raw_people
UNION ALL SELECT 'main_staging', 'stg_popular_people', 'VIEW', count(*) FROM raw_people
UNION ALL SELECT 'main_intermediate', 'int_people_enriched', 'VIEW', count(*) FROM raw_people
UNION ALL SELECT 'main_marts', table_name, 'BASE TABLE', n_rows FROM csv_export
