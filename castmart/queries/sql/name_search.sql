SELECT person_sk, person_name, department, gender, popularity_score
FROM people WHERE contains(lower(person_name), 'vel')
