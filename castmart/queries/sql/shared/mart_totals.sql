-- The control totals of the six marts, as built from the CSV lines (load 1) and the raw pull (2).
WITH records AS (
    SELECT load_no, regexp_replace(name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS person_name,
           coalesce(known_for_department, 'Unknown') AS department,
           if(gender IN (1, 2, 3), gender, 0) AS code,
           round(popularity::VARCHAR::DECIMAL(30, 22) * 10000)::BIGINT AS units,
           row_number() OVER (PARTITION BY load_no ORDER BY popularity DESC, name) AS place
    FROM (SELECT 1 AS load_no, * EXCLUDE (line_id) FROM csv_ingest UNION ALL SELECT 2, * FROM raw_people)
), mart_rows AS (
    SELECT load_no, 'fct_people' AS table_name, units / 10000 AS score, person_name FROM records
    UNION ALL
    SELECT load_no, 'mart_top_100', units / 10000, person_name FROM records WHERE place <= 100
    UNION ALL
    SELECT load_no,
           ['mart_department_gender_matrix', 'dim_department_stats', 'dim_gender_stats',
            'mart_global_kpis'][grouping(department, code) + 1],
           round(sum(units) / (10 * count(units))) / 1000,
           if(grouping(department, code) > 0, arg_min_null(person_name, place), NULL)
    FROM records GROUP BY load_no, CUBE (department, code)
), marts AS (
    SELECT unnest([1, 2]) AS load_no, table_name FROM csv_export
)
SELECT load_no, table_name,
       if(table_name = 'mart_global_kpis', 1, count(mart_rows.load_no)) AS n_rows,
       sum(score) AS score_total, coalesce(sum(length(person_name)), 0)::BIGINT AS name_chars
FROM marts LEFT JOIN mart_rows USING (load_no, table_name)
GROUP BY load_no, table_name
