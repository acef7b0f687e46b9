WITH records AS (
    SELECT 1 AS of_run, name, gender, popularity FROM csv_ingest
    UNION ALL SELECT 2, name, gender, popularity FROM raw_people
), runs AS (
    SELECT
        run_no,
        count(of_run) AS n_people,
        2 * (count(name) < n_people)::BIGINT + 2 * (count(popularity) < n_people)::BIGINT
            + (count(gender) < n_people)::BIGINT
            + (count(*) FILTER (gender NOT BETWEEN 0 AND 3) > 0)::BIGINT AS n_failed_checks
    FROM (VALUES (1), (2)) AS numbers (run_no) LEFT JOIN records ON of_run = run_no
    GROUP BY run_no
)
SELECT
    *,
    if(n_failed_checks = 0, 'exported', 'blocked') AS status,
    last_value(if(n_failed_checks = 0, n_people, NULL) IGNORE NULLS) OVER (ORDER BY run_no)
        AS n_exported_people
FROM runs
