SELECT department, avg_popularity, max_popularity, min_popularity, stddev_popularity, sum_popularity
FROM dim_department_stats
