SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY observed_at DESC, reading_id DESC) = 1
    AND NOT is_removed
