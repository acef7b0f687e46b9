SELECT gender, rank() OVER (PARTITION BY gender ORDER BY person_sk) AS position, person_name,
       department, popularity_score, person_name || ' (' || department || ')' AS label
FROM people WHERE gender_code IN (1, 2) QUALIFY position <= 10
