WITH files AS (
    -- A record is well quoted, over as many lines as that takes, or else it is one line.
    SELECT upload_id, list_filter(regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''),
        '(?:"(?:[^"]|"")*"|[^",\n]*)(?:,(?:"(?:[^"]|"")*"|[^",\n]*))*(?:\r?\n|$)|[^\n]*\n?'
    ), lambda record: record <> '') AS records
    FROM csv_uploads
), numbered AS (
    SELECT upload_id, regexp_replace(record, '\r?\n$', '') AS line_text,
           1 + coalesce(sum(len(string_split(record, chr(10))) - 1) OVER earlier, 0)::INT AS line_no
    FROM (SELECT upload_id, unnest(records) AS record, generate_subscripts(records, 1) AS n FROM files)
    WINDOW earlier AS (PARTITION BY upload_id ORDER BY n ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS cells,
           [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells]
               AS fields,
           array_to_string(cells, ',') IS NOT DISTINCT FROM line_text AS is_well_quoted
    FROM numbered
), headers AS (
    SELECT upload_id, [if(strlen(field) = length(field), lower(field), '') FOR field IN fields] AS names,
           ['gender', 'known_for_department', 'name', 'original_name', 'popularity'] AS wanted,
           is_well_quoted AND wanted = list_sort([n FOR n IN names IF list_contains(wanted, n)])
               AS is_usable
    FROM split WHERE line_no = 1
), judged AS (
    SELECT upload_id, line_no, [fields[list_position(names, n)] FOR n IN wanted] AS texts,
           CASE WHEN NOT is_usable THEN 'bad_header'
                WHEN line_text = '' THEN 'blank'
                WHEN NOT is_well_quoted THEN 'bad_quoting'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN NOT regexp_full_match(texts[1], '-?\d{1,9}') THEN 'bad_gender'
                WHEN NOT regexp_full_match(texts[5], '-?\d{1,6}(\.\d+)?') THEN 'bad_popularity'
           END AS reason,
           if(reason IS NULL, texts, NULL) AS accepted
    FROM split JOIN headers USING (upload_id) WHERE line_no > 1
)
SELECT upload_id, line_no, reason, accepted[3] AS name, accepted[1]::INT AS gender,
       accepted[2] AS known_for_department, accepted[4] AS original_name,
       accepted[5]::DOUBLE AS popularity
FROM judged
