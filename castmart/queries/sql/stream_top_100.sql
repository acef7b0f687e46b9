SELECT rank() OVER (ORDER BY score DESC NULLS LAST, person_id) AS rank, person_id, person_name,
       department, score AS popularity_score
FROM current_people QUALIFY rank <= 100
