-- The feed without its copies, with the cleaned fields and the calendar of each row.
SELECT
    *,
    regexp_replace(name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS person_name,
    coalesce(known_for_department, 'Unknown') AS department,
    round(popularity::VARCHAR::DECIMAL(30, 22) * 10000)::BIGINT AS units,
    units / 10000 AS score,
    CASE WHEN units >= 100000 THEN 'high' WHEN units >= 30000 THEN 'medium' ELSE 'low' END AS tier,
    observed_at::DATE AS observed_on,
    date_trunc('week', observed_at)::DATE AS week_start
FROM (SELECT DISTINCT * FROM people_feed)
