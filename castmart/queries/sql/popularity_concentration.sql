WITH places AS (
    SELECT department, units, count(*) OVER own AS n,
           row_number() OVER (own ORDER BY units DESC) AS place
    FROM people WHERE units IS NOT NULL WINDOW own AS (PARTITION BY department)
)
SELECT
    department,
    top_pct,
    count(*) FILTER (100 * (place - 1) < n * top_pct) AS n_top,
    min(units) FILTER (100 * (place - 1) < n * top_pct) / 10000 AS cutoff_score,
    sum(units) FILTER (100 * (place - 1) < n * top_pct) / nullif(sum(units), 0) AS score_share
FROM places, (VALUES (1), (5), (10), (25), (50)) AS percents (top_pct)
GROUP BY department, top_pct
