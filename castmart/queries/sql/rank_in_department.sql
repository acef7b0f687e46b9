SELECT person_name, department, popularity_score, popularity_rank_in_department
FROM int_people_enriched
