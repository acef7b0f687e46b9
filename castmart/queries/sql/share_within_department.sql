SELECT * EXCLUDE (avg_popularity) FROM mart_department_gender_matrix
