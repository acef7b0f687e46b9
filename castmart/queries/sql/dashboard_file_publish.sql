WITH headers (table_name, header) AS (VALUES
    ('fct_people',
     'person_sk,person_name,original_name,gender,gender_code,department,popularity_score,'
     || 'has_translated_name,popularity_tier,popularity_rank_overall,popularity_rank_in_department,'
     || 'popularity_rank_in_gender,popularity_percentile,popularity_zscore_in_department,'
     || 'is_top_1_pct,department_size,gender_size'),
    ('dim_department_stats',
     'department,n_people,n_female,n_male,n_non_binary,n_not_specified,avg_popularity,'
     || 'median_popularity,max_popularity,min_popularity,stddev_popularity,sum_popularity,'
     || 'n_high_tier,n_medium_tier,n_low_tier,pct_female,top_person_name,top_person_popularity'),
    ('dim_gender_stats',
     'gender,n_people,pct_of_total,avg_popularity,median_popularity,max_popularity,'
     || 'min_popularity,stddev_popularity,sum_popularity,n_high_tier,n_medium_tier,n_low_tier,'
     || 'top_person_name,top_person_popularity'),
    ('mart_top_100', 'rank,person_name,department,popularity_score,gender'),
    ('mart_department_gender_matrix', 'department,gender,n_people,avg_popularity,pct_of_department'),
    ('mart_global_kpis',
     'total_people,n_departments,avg_popularity_score,max_popularity_score,pct_female,'
     || 'n_high_tier,top_person_name')
)
SELECT attempt_no, table_name || '.csv' AS file_name, header, n_rows, score_total, name_chars
FROM (VALUES (1, 1), (2, 1), (3, 2)) AS attempts (attempt_no, load_no)
JOIN mart_totals USING (load_no)
JOIN headers USING (table_name)
