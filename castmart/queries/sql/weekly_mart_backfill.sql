WITH states AS (
    SELECT weeks.week_start, r.* EXCLUDE (week_start)
    FROM (SELECT DISTINCT week_start FROM readings) AS weeks
    JOIN readings AS r ON r.week_start <= weeks.week_start
    QUALIFY row_number() OVER (
        PARTITION BY weeks.week_start, person_id ORDER BY observed_at DESC, reading_id DESC
    ) = 1
)
SELECT week_start, department, count(*) AS n_people, count(*) FILTER (gender = 1) AS n_female,
       avg(score) AS avg_score, median(score) AS median_score,
       first(person_id ORDER BY score DESC NULLS LAST, person_id) AS top_person_id
FROM states WHERE NOT is_removed GROUP BY ALL
