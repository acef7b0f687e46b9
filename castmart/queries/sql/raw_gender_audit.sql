SELECT
    gender,
    count(*) AS n_rows,
    count(DISTINCT name) AS n_unique_names,
    round(100 * sum(popularity::VARCHAR::DECIMAL(30, 18)) / count(popularity)) / 100
        AS avg_popularity
FROM raw_people GROUP BY gender
