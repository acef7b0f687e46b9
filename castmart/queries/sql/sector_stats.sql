SELECT
    coalesce(sector, 'unmapped') AS sector,
    count(DISTINCT department) AS n_departments,
    count(*) AS n_people,
    round(10000 * count(*) FILTER (gender_code = 1) / count(*)) / 100 AS pct_female,
    round(sum(units) / (10 * count(units))) / 1000 AS avg_popularity,
    round(median(units) / 10) / 1000 AS median_popularity
FROM people LEFT JOIN department_sectors USING (department)
GROUP BY 1
