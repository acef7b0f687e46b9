SELECT person_name, popularity_score, popularity_rank_overall, is_top_1_pct FROM int_people_enriched
