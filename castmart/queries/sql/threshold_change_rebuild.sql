SELECT
    department,
    count(*) AS n_people,
    count(*) FILTER (popularity_tier = 'high') AS n_high_before,
    count(*) FILTER (popularity_tier = 'medium') AS n_medium_before,
    count(*) FILTER (popularity_tier = 'low') AS n_low_before,
    count(*) FILTER (popularity_score >= 8) AS n_high_after,
    count(*) FILTER (popularity_score >= 2 AND popularity_score < 8) AS n_medium_after,
    n_people - n_high_after - n_medium_after AS n_low_after
FROM people GROUP BY department
