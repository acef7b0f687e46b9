SELECT
    view_id,
    count(person_sk) AS n_people,
    count(DISTINCT department) AS n_departments,
    count(*) FILTER (gender = 'female') AS n_female,
    count(*) FILTER (popularity_tier = 'high') AS n_high_tier,
    avg(popularity_score) AS avg_score,
    max(popularity_score) AS max_score
FROM saved_views LEFT JOIN view_matches USING (view_id)
GROUP BY view_id
