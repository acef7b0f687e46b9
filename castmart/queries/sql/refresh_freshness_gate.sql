WITH runs (run_no, as_of, error_days) AS (
    VALUES (1, TIMESTAMP '2024-01-29', 30), (2, TIMESTAMP '2024-04-01', 30),
           (3, TIMESTAMP '2024-04-01', 60)
), lines AS (
    SELECT loaded_at, records.*
    FROM people_csv LEFT JOIN source_files USING (file_id)
    LEFT JOIN csv_ingest AS records ON records.line_id = people_csv.line_id
), judged AS (
    SELECT
        run_no,
        count(line_id) AS n_records,
        max(loaded_at) AS max_loaded_at,
        CASE WHEN max_loaded_at >= as_of - INTERVAL 7 DAYS THEN 'pass'
             WHEN max_loaded_at >= as_of - to_days(error_days) THEN 'warn'
             ELSE 'error' END AS freshness,
        if(freshness <> 'error'
           AND n_records = count(name || popularity) FILTER (gender BETWEEN 0 AND 3),
           'exported', 'blocked') AS status
    FROM runs LEFT JOIN lines ON coalesce(loaded_at <= as_of, true)
    GROUP BY run_no, as_of, error_days
)
SELECT *, last_value(if(status = 'exported', n_records, NULL) IGNORE NULLS) OVER (ORDER BY run_no)
              AS n_exported_people
FROM judged
