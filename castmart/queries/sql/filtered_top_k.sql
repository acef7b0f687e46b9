SELECT rank() OVER (ORDER BY person_sk) AS position, person_name, popularity_score,
       popularity_rank_in_department
FROM int_people_enriched WHERE department = 'Directing' AND gender_code = 1 QUALIFY position <= 10
