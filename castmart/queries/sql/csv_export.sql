SELECT 'fct_people' AS table_name, count(*) AS n_rows, 17 AS n_columns,
       sum(popularity_score) AS score_total,
       coalesce(sum(length(person_name)), 0)::BIGINT AS name_chars
FROM people
UNION ALL
SELECT 'dim_department_stats', count(*), 18, sum(avg_popularity),
       coalesce(sum(length(top_person_name)), 0)::BIGINT
FROM dim_department_stats
UNION ALL
SELECT 'dim_gender_stats', count(*), 14, sum(avg_popularity),
       coalesce(sum(length(top_person_name)), 0)::BIGINT
FROM dim_gender_stats
UNION ALL
SELECT 'mart_top_100', count(*), 5, sum(popularity_score),
       coalesce(sum(length(person_name)), 0)::BIGINT
FROM mart_top_100
UNION ALL
SELECT 'mart_department_gender_matrix', count(*), 5, sum(avg_popularity), 0
FROM mart_department_gender_matrix
UNION ALL
SELECT 'mart_global_kpis', 1, 7, avg_popularity_score, coalesce(length(top_person_name), 0)
FROM mart_global_kpis
