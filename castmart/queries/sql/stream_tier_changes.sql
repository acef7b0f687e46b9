WITH fresh AS (
    SELECT * FROM scored_readings
    QUALIFY observed_at = max(observed_at) OVER (
        PARTITION BY person_id ORDER BY loaded_at, reading_id
    )
)
SELECT reading_id, person_id, observed_at,
       lag(tier) OVER (PARTITION BY person_id ORDER BY loaded_at, reading_id) AS from_tier,
       tier AS to_tier, score AS popularity_score
FROM fresh QUALIFY from_tier <> to_tier
