SELECT * EXCLUDE (units, popularity_tier) FROM people
