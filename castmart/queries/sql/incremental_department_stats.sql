WITH states AS (
    SELECT *
    FROM readings
    JOIN (VALUES (1, TIMESTAMP '2024-01-22'), (2, TIMESTAMP '2024-02-12'),
                 (3, TIMESTAMP 'infinity')) AS loads (load_no, ends_at) ON loaded_at < ends_at
    QUALIFY row_number() OVER (
        PARTITION BY load_no, person_id ORDER BY observed_at DESC, reading_id DESC
    ) = 1
)
SELECT load_no, department, count(*) AS n_people, count(*) FILTER (gender = 1) AS n_female,
       count(*) FILTER (tier = 'high') AS n_high_tier, sum(units) / 10000 AS sum_score,
       max(score) AS max_score
FROM states WHERE NOT is_removed GROUP BY ALL
