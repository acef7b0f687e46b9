-- Every line but the headers, with its unquoted fields and the reason to reject it, if any.
SELECT
    *,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS cells,
    [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells]
        AS fields,
    CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
         WHEN array_to_string(cells, ',') IS DISTINCT FROM line_text THEN 'bad_quoting'
         WHEN len(fields) <> 5 THEN 'field_count'
         WHEN NOT regexp_full_match(fields[2], '-?\d{1,9}') THEN 'bad_gender'
         WHEN NOT regexp_full_match(fields[5], '-?\d{1,6}(\.\d+)?') THEN 'bad_popularity'
    END AS reason
FROM people_csv
WHERE line_no <> 1
