SELECT
    count(*) AS total_people,
    count(DISTINCT department) AS n_departments,
    round(sum(units) / (10 * count(units))) / 1000 AS avg_popularity_score,
    round(max(units) / 10) / 1000 AS max_popularity_score,
    round(10000 * count(*) FILTER (gender_code = 1) / nullif(count(*), 0)) / 100 AS pct_female,
    count(*) FILTER (popularity_tier = 'high') AS n_high_tier,
    arg_min_null(person_name, person_sk) AS top_person_name
FROM people
