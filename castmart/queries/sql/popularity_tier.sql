SELECT person_name, popularity_score, popularity_tier FROM people
