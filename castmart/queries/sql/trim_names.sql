SELECT person_name, original_name FROM people
