SELECT department, count(*) AS n_people FROM people GROUP BY department HAVING count(*) >= 5
