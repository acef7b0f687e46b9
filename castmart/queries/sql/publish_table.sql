SELECT person_name, department, gender, popularity_score, popularity_tier FROM people
