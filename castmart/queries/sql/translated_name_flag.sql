SELECT name, original_name, name <> original_name AS has_translated_name FROM raw_people
