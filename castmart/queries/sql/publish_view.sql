SELECT department, popularity_tier, count(*) AS n_people FROM people GROUP BY ALL
