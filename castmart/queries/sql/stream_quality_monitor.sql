SELECT
    time_bucket(INTERVAL 6 HOURS, loaded_at) - to_hours(6 * steps) AS window_start,
    count(*) AS n_rows,
    count(*) FILTER (person_id IS NULL OR observed_at IS NULL) AS n_null_keys,
    count(*) - count(name) AS n_null_names,
    count(*) - count(popularity) AS n_null_scores,
    count(*) - count(*) FILTER (gender BETWEEN 0 AND 3) AS n_bad_genders,
    if(n_null_keys + n_null_names + n_null_scores + n_bad_genders = 0, 'pass', 'fail') AS status
FROM people_feed, range(4) AS earlier (steps)
WHERE NOT is_removed
GROUP BY window_start
