SELECT
    count(*) AS n_people,
    count(*) FILTER (name <> original_name) AS n_translated,
    count(*) FILTER (name IS NULL OR original_name IS NULL) AS n_unknown,
    round(10000 * n_translated / nullif(n_people, 0)) / 100 AS pct_translated
FROM raw_people
