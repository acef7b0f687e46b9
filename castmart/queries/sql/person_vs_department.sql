SELECT person_name, department, popularity_score, avg_popularity AS department_avg,
       median_popularity AS department_median, popularity_score - avg_popularity AS diff_from_avg
FROM people JOIN group_profiles USING (department)
