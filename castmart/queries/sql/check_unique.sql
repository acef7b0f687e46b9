SELECT name, count(*) AS n_records FROM raw_people GROUP BY name HAVING count(name) > 1
