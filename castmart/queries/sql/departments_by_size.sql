SELECT
    rank() OVER (ORDER BY count(*) DESC, department) AS position,
    department,
    count(*) AS n_people,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_total,
    position = 1 AS is_leader
FROM people GROUP BY department
