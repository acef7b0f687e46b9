SELECT line_id, file_id, line_no, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
