SELECT * EXCLUDE (gender)
FROM department_gender_counts
JOIN group_profiles USING (department, n_people)
JOIN department_pct_female USING (department)
