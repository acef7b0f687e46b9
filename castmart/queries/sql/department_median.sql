SELECT department, median_popularity FROM dim_department_stats
