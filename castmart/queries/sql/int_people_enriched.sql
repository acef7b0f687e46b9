WITH norms AS (
    SELECT department, count(*) AS size, avg(units) AS mean, stddev_samp(units) AS deviation
    FROM people GROUP BY department
), everyone AS (
    SELECT count(*) AS n FROM people
)
SELECT
    p.* EXCLUDE (units),
    person_sk AS popularity_rank_overall,
    rank() OVER (PARTITION BY department ORDER BY person_sk) AS popularity_rank_in_department,
    rank() OVER (PARTITION BY gender ORDER BY person_sk) AS popularity_rank_in_gender,
    round(10000 * (rank() OVER (ORDER BY units NULLS LAST) - 1) / greatest(n - 1, 1)) / 10000
        AS popularity_percentile,
    if(deviation > 0, round(10000 * (units - mean) / deviation) / 10000, 0)
        AS popularity_zscore_in_department,
    100 * (person_sk - 1) < n AS is_top_1_pct,
    size AS department_size,
    count(*) OVER (PARTITION BY gender) AS gender_size
FROM people AS p JOIN norms USING (department), everyone
