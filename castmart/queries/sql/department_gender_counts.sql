SELECT
    department,
    count(*) AS n_people,
    count(*) FILTER (gender_code = 1) AS n_female,
    count(*) FILTER (gender_code = 2) AS n_male,
    count(*) FILTER (gender_code = 3) AS n_non_binary,
    n_people - n_female - n_male - n_non_binary AS n_not_specified
FROM people GROUP BY department
