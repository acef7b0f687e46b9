SELECT *, row_number() OVER (
    ORDER BY popularity DESC NULLS LAST, name NULLS LAST, gender NULLS LAST,
             known_for_department NULLS LAST, original_name NULLS LAST
) AS person_sk
FROM raw_people
