WITH followers AS (
    SELECT 'popular_people' AS table_name, count(*) AS n_rows, sum(popularity) AS score_total
    FROM raw_people
    UNION ALL
    SELECT unnest(['stg_popular_people', 'int_people_enriched']), count(*), sum(popularity_score)
    FROM people
)
SELECT unnest(['reloaded', 'rebuilt']) AS phase, table_name, false AS is_stale, n_rows, score_total
FROM followers
UNION ALL
SELECT ['reloaded', 'rebuilt'][load_no], table_name, load_no = 1, n_rows, score_total
FROM mart_totals
