SELECT person_name, gender, popularity_score, popularity_rank_in_gender FROM int_people_enriched
