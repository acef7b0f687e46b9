SELECT
    file_id,
    column_name,
    count(value) AS n_values,
    CASE WHEN count(value) = 0 THEN NULL
         WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    concat(column_name, ' ', inferred_type)
        IN ('gender double', 'gender string', 'popularity string') AS is_drifted
FROM (
    SELECT file_id, unnest(fields) AS value,
           unnest(['name', 'gender', 'known_for_department', 'original_name', 'popularity'])
               AS column_name
    FROM parsed_lines WHERE reason IS NULL OR reason IN ('bad_gender', 'bad_popularity')
)
GROUP BY file_id, column_name
