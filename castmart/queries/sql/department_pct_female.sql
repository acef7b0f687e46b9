SELECT department, round(10000 * count(*) FILTER (gender_code = 1) / count(*)) / 100 AS pct_female
FROM people GROUP BY department
