SELECT * FROM feed WHERE person_id IS NOT NULL AND observed_at IS NOT NULL
