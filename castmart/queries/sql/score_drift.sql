WITH samples AS (
    SELECT department, week_start, units, 0 AS in_previous, 1 AS in_current FROM last_of_week
    UNION ALL SELECT department, week_start + 7, units, 1, 0 FROM last_of_week
), shares AS (
    SELECT *, sum(in_previous) OVER up_to / nullif(sum(in_previous) OVER own, 0)
              - sum(in_current) OVER up_to / nullif(sum(in_current) OVER own, 0) AS gap
    FROM samples
    WINDOW own AS (PARTITION BY department, week_start),
           up_to AS (PARTITION BY department, week_start ORDER BY units)
)
SELECT department, week_start, sum(in_previous)::BIGINT AS n_previous,
       sum(in_current)::BIGINT AS n_current, max(abs(gap)) AS ks_distance
FROM shares WHERE gap IS NOT NULL GROUP BY ALL
