SELECT person_name, department, gender, department_size, gender_size FROM int_people_enriched
