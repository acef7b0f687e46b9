SELECT person_name, popularity_score, person_sk AS popularity_rank_overall FROM people
