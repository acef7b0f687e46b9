SELECT person_name, popularity_score, popularity_percentile FROM int_people_enriched
