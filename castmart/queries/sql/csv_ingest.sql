SELECT line_id, fields[1] AS name, fields[2]::INT AS gender, fields[3] AS known_for_department,
       fields[4] AS original_name, fields[5]::DOUBLE AS popularity
FROM parsed_lines WHERE reason IS NULL
