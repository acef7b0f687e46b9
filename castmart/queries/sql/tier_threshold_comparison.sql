SELECT
    high_threshold,
    medium_threshold,
    gender,
    popularity_tier AS current_tier,
    CASE WHEN units >= 10000 * high_threshold THEN 'high'
         WHEN units >= 10000 * medium_threshold THEN 'medium' ELSE 'low' END AS new_tier,
    count(*) AS n_people
FROM people, (VALUES (8, 2), (15, 5), (20, 10)) AS candidates (high_threshold, medium_threshold)
GROUP BY ALL
