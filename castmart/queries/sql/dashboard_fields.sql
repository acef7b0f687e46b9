SELECT
    person_name,
    department,
    gender,
    popularity_score,
    CASE WHEN units >= 200000 THEN 'A-list' WHEN units >= 100000 THEN 'Star'
         WHEN units >= 30000 THEN 'Established' ELSE 'Rising' END AS career_seniority,
    if(gender_code IN (1, 3), 1, 0) AS is_underrepresented
FROM people
