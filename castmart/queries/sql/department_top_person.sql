SELECT department, top_person_name, top_person_popularity FROM dim_department_stats
