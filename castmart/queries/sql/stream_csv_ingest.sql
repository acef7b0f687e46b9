SELECT
    file_id,
    count(*) - count(reason) AS n_accepted,
    count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND known_for_department IS NULL) AS n_null_department,
    sum(popularity) AS popularity_sum
FROM parsed_lines LEFT JOIN csv_ingest USING (line_id)
GROUP BY file_id
