SELECT
    file_id,
    source_name,
    expected_rows,
    count(*) FILTER (line_no <> 1) AS n_records,
    CASE WHEN count(file_name) = 0 THEN 'unannounced'
         WHEN count(line_id) = 0 THEN 'missing'
         WHEN expected_rows IS NULL THEN 'unchecked'
         WHEN n_records < expected_rows THEN 'short'
         WHEN n_records > expected_rows THEN 'long'
         ELSE 'ok' END AS status
FROM source_files FULL JOIN people_csv USING (file_id)
GROUP BY file_id, source_name, expected_rows
