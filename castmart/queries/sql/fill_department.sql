SELECT known_for_department, coalesce(known_for_department, 'Unknown') AS department,
       count(*) AS n_people
FROM raw_people GROUP BY ALL
