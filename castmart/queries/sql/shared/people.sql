-- Every raw row, cleaned and numbered in rank order. units is the score in ten-thousandths:
-- a quotient of whole numbers rounds exactly, so all rounded figures are computed from it.
SELECT
    row_number() OVER (
        ORDER BY r.popularity DESC NULLS LAST, r.name NULLS LAST, r.gender NULLS LAST,
                 r.known_for_department NULLS LAST, r.original_name NULLS LAST
    ) AS person_sk,
    regexp_replace(r.name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS person_name,
    regexp_replace(r.original_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS original_name,
    CASE r.gender WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non_binary'
         ELSE 'not_specified' END AS gender,
    r.gender AS gender_code,
    coalesce(r.known_for_department, 'Unknown') AS department,
    round(r.popularity::VARCHAR::DECIMAL(30, 22) * 10000)::BIGINT AS units,
    units / 10000 AS popularity_score,
    r.name <> r.original_name AS has_translated_name,
    CASE WHEN units >= 100000 THEN 'high' WHEN units >= 30000 THEN 'medium' ELSE 'low' END
        AS popularity_tier
FROM raw_people AS r
