SELECT * FROM scored_readings
QUALIFY row_number() OVER (
    PARTITION BY person_id, week_start ORDER BY observed_at DESC, reading_id DESC
) = 1
