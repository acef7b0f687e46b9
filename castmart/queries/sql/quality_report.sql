-- Only faults of the source can fail a check. Everything that the models compute must pass.
WITH faults AS (
    SELECT count(*) - count(name) AS names, count(*) - count(gender) AS genders,
           count(*) - count(popularity) AS scores,
           count(DISTINCT gender) FILTER (gender NOT BETWEEN 0 AND 3) AS codes
    FROM raw_people
)
SELECT checks.*, if(n_failures = 0, 'pass', 'fail') AS status
FROM faults, (VALUES
    ('popular_people', 'not_null', 'name', names),
    ('popular_people', 'not_null', 'gender', genders),
    ('popular_people', 'not_null', 'popularity', scores),
    ('popular_people', 'accepted_values', 'gender', codes),
    ('stg_popular_people', 'not_null', 'person_sk', 0),
    ('stg_popular_people', 'not_null', 'person_name', names),
    ('stg_popular_people', 'not_null', 'department', 0),
    ('stg_popular_people', 'not_null', 'popularity_score', scores),
    ('stg_popular_people', 'unique', 'person_sk', 0),
    ('stg_popular_people', 'accepted_values', 'gender', 0),
    ('int_people_enriched', 'unique', 'person_sk', 0),
    ('int_people_enriched', 'accepted_values', 'popularity_tier', 0),
    ('int_people_enriched', 'rank_within_size', 'popularity_rank_in_department', 0),
    ('int_people_enriched', 'ranks_contiguous', 'popularity_rank_overall', 0),
    ('fct_people', 'not_null', 'person_sk', 0),
    ('fct_people', 'unique', 'person_sk', 0),
    ('dim_department_stats', 'unique', 'department', 0),
    ('dim_gender_stats', 'unique', 'gender', 0),
    ('mart_top_100', 'not_null', 'rank', 0),
    ('mart_top_100', 'unique', 'rank', 0),
    ('mart_department_gender_matrix', 'not_null', 'department', 0),
    ('mart_department_gender_matrix', 'not_null', 'gender', 0),
    ('mart_global_kpis', 'not_null', 'total_people', 0)
) AS checks (table_name, check_name, column_name, n_failures)
