SELECT person_sk AS rank, person_name, department, popularity_score, gender
FROM people WHERE person_sk <= 100
