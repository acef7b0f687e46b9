WITH records AS (
    SELECT coalesce(known_for_department, 'Unknown') AS department,
           if(gender IN (1, 2, 3), gender, 0) AS gender,
           round(popularity::VARCHAR::DECIMAL(30, 22) * 10000)::BIGINT AS units
    FROM csv_ingest
), mart_rows AS (
    SELECT 'fct_people' AS mart, units / 10000 AS score FROM records
    UNION ALL (SELECT 'mart_top_100', units / 10000 FROM records ORDER BY units DESC LIMIT 100)
    UNION ALL
    SELECT ['mart_department_gender_matrix', 'dim_department_stats', 'dim_gender_stats',
            'mart_global_kpis'][grouping(department, gender) + 1],
           round(sum(units) / (10 * count(units))) / 1000
    FROM records GROUP BY CUBE (department, gender)
)
SELECT
    table_name,
    count(mart) AS n_rows,
    sum(score) AS score_total,
    any_value(gate.n_failed_checks) AS n_failed_checks,
    if(any_value(gate.status) = 'exported', count(mart), NULL) AS n_exported
FROM (VALUES ('fct_people'), ('dim_department_stats'), ('dim_gender_stats'), ('mart_top_100'),
             ('mart_department_gender_matrix'), ('mart_global_kpis')) AS marts (table_name)
JOIN refresh_quality_gate AS gate ON gate.run_no = 1
LEFT JOIN mart_rows ON mart = table_name
GROUP BY table_name
