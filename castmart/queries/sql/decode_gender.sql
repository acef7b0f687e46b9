SELECT gender_code, gender, count(*) AS n_people FROM people GROUP BY ALL
