SELECT
    *,
    CASE WHEN max_loaded_at + INTERVAL 7 DAY >= TIMESTAMP '2024-02-26' THEN 'pass'
         WHEN max_loaded_at + INTERVAL 30 DAY >= TIMESTAMP '2024-02-26' THEN 'warn'
         ELSE 'error' END AS status
FROM (
    SELECT 'source_files' AS table_name, coalesce(source_name, 'unknown') AS source_name,
           max(loaded_at) AS max_loaded_at
    FROM source_files GROUP BY 2
    UNION ALL SELECT 'people_feed', 'feed', max(loaded_at) FROM people_feed
)
