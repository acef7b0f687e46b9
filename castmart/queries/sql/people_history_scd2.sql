WITH corrected AS (
    SELECT *, (name, gender, known_for_department, original_name, popularity) AS profile
    FROM readings
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY person_id, observed_at)
), events AS (
    SELECT * FROM corrected
    WINDOW own AS (PARTITION BY person_id ORDER BY observed_at)
    QUALIFY is_removed OR lag(is_removed, 1, true) OVER own
         OR profile IS DISTINCT FROM lag(profile) OVER own
)
SELECT
    person_id,
    count(*) FILTER (NOT is_removed) OVER own AS version_no,
    observed_at AS valid_from,
    lead(observed_at) OVER own AS valid_to,
    valid_to IS NULL AS is_current,
    name, gender, known_for_department, original_name, popularity
FROM events
WINDOW own AS (PARTITION BY person_id ORDER BY observed_at)
QUALIFY NOT is_removed
