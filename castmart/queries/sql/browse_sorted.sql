SELECT rank() OVER (ORDER BY person_name NULLS LAST, person_sk) AS position,
       person_sk, person_name, department, gender, popularity_score
FROM people QUALIFY position BETWEEN 201 AND 300
