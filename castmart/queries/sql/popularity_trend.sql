WITH daily AS (
    SELECT person_id, observed_on AS score_date, score AS daily_score
    FROM scored_readings
    QUALIFY row_number() OVER (
        PARTITION BY person_id, observed_on ORDER BY observed_at DESC, reading_id DESC
    ) = 1
)
SELECT *, avg(daily_score) OVER (own RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7d,
       daily_score - lag(daily_score) OVER own AS score_change
FROM daily WINDOW own AS (PARTITION BY person_id ORDER BY score_date)
