SELECT * EXCLUDE (gender), person_name || ' (' || department || ')' AS label
FROM mart_top_100 WHERE rank <= 15
