SELECT * FROM int_people_enriched
