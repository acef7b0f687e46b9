SELECT
    *,
    (n_top / sum(n_top) OVER ()) / (n_people / sum(n_people) OVER ()) AS representation_ratio
FROM (
    SELECT department, gender, count(*) AS n_people, count(*) FILTER (is_top_1_pct) AS n_top,
           min(person_sk) AS best_rank
    FROM int_people_enriched GROUP BY ALL
)
