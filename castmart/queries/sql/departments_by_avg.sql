SELECT rank() OVER (ORDER BY avg_popularity NULLS LAST, department) AS position,
       department, avg_popularity, median_popularity, n_people
FROM dim_department_stats
