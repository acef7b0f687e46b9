-- The figures of each department and of each gender. The other key is null.
SELECT
    department,
    gender,
    count(*) AS n_people,
    round(sum(units) / (10 * count(units))) / 1000 AS avg_popularity,
    round(median(units) / 10) / 1000 AS median_popularity,
    round(max(units) / 10) / 1000 AS max_popularity,
    round(min(units) / 10) / 1000 AS min_popularity,
    round(stddev_samp(units) / 10) / 1000 AS stddev_popularity,
    round(sum(units) / 10) / 1000 AS sum_popularity,
    count(*) FILTER (popularity_tier = 'high') AS n_high_tier,
    count(*) FILTER (popularity_tier = 'medium') AS n_medium_tier,
    count(*) FILTER (popularity_tier = 'low') AS n_low_tier,
    arg_min_null(person_name, person_sk) AS top_person_name,
    max_popularity AS top_person_popularity
FROM people
GROUP BY GROUPING SETS (department, gender)
