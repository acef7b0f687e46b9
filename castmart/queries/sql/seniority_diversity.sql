SELECT
    *,
    round(10000 * n_underrepresented / n_people) / 100 AS pct_underrepresented,
    round(10000 * sum(n_underrepresented) OVER own / sum(n_people) OVER own) / 100 AS department_pct
FROM (
    SELECT department, career_seniority, count(*) AS n_people,
           count(*) FILTER (is_underrepresented = 1) AS n_underrepresented
    FROM dashboard_fields GROUP BY ALL
)
WINDOW own AS (PARTITION BY department)
