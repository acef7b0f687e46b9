SELECT
    reading_id, person_id, observed_at, is_removed, person_name,
    CASE gender WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non_binary'
         ELSE 'not_specified' END AS gender,
    department, score AS popularity_score, tier AS popularity_tier,
    name <> original_name AS has_translated_name
FROM readings
