SELECT 'gender' AS column_name, gender::VARCHAR AS bad_value, count(*) AS n_records
FROM raw_people WHERE gender NOT BETWEEN 0 AND 3 GROUP BY gender
UNION ALL
SELECT 'known_for_department', known_for_department, count(*)
FROM raw_people
WHERE known_for_department NOT IN (
    'Acting', 'Directing', 'Writing', 'Production', 'Sound', 'Editing', 'Visual Effects', 'Crew',
    'Art', 'Costume & Make-Up', 'Camera', 'Lighting', 'Creator'
)
GROUP BY known_for_department
