SELECT person_id, reading_id, observed_at, name, gender, known_for_department, original_name,
       popularity
FROM current_people
