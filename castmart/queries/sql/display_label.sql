SELECT person_name, department, person_name || ' (' || department || ')' AS label FROM people
