SELECT department, rank() OVER (PARTITION BY department ORDER BY person_sk) AS position,
       person_name, gender, popularity_score
FROM people QUALIFY position <= 3
