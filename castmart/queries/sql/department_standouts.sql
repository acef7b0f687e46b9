SELECT department, popularity_rank_in_department, person_name, popularity_score,
       popularity_zscore_in_department
FROM int_people_enriched WHERE popularity_zscore_in_department >= 3
