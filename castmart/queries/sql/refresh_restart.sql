SELECT * FROM mart_department_gender_matrix
