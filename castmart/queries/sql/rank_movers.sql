WITH states AS (
    SELECT *
    FROM readings
    JOIN (VALUES ('old', TIMESTAMP '2024-01-29'), ('new', TIMESTAMP '2024-02-26'))
        AS editions (edition, closes_at) ON observed_at < closes_at
    QUALIFY row_number() OVER (
        PARTITION BY edition, person_id ORDER BY observed_at DESC, reading_id DESC
    ) = 1
), places AS (
    SELECT edition, person_id, score,
           rank() OVER (PARTITION BY edition ORDER BY score DESC NULLS LAST, person_id) AS place
    FROM states WHERE NOT is_removed
)
SELECT
    person_id, o.place AS old_rank, n.place AS new_rank, o.score AS old_score, n.score AS new_score,
    o.place - n.place AS places_gained,
    CASE WHEN o.place IS NULL THEN 'entered' WHEN n.place IS NULL THEN 'left'
         WHEN n.place < o.place THEN 'up' WHEN n.place > o.place THEN 'down' ELSE 'same'
    END AS status
FROM (SELECT * FROM places WHERE edition = 'old') AS o
FULL JOIN (SELECT * FROM places WHERE edition = 'new') AS n USING (person_id)
