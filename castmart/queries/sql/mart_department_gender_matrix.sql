SELECT
    department,
    gender,
    count(*) AS n_people,
    round(sum(units) / (10 * count(units))) / 1000 AS avg_popularity,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY department)) / 100
        AS pct_of_department
FROM people GROUP BY department, gender
