SELECT gender, count(*) AS n_people,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_total
FROM people GROUP BY gender
