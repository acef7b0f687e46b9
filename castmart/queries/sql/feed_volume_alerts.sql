WITH counted AS (
    SELECT * FROM feed WHERE observed_at IS NOT NULL AND NOT is_removed
), calendar AS (
    SELECT unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE
        AS feed_date
    FROM counted
), daily AS (
    SELECT feed_date, count(reading_id) AS n_readings,
           count(reading_id) - count(popularity) AS n_null_scores
    FROM calendar LEFT JOIN counted ON observed_on = feed_date GROUP BY feed_date
)
SELECT
    *,
    if(count(*) OVER past = 7, avg(n_readings) OVER past, NULL) AS baseline,
    coalesce(n_readings NOT BETWEEN baseline / 2 AND baseline * 2, false) AS volume_alert,
    20 * n_null_scores > n_readings AS null_alert
FROM daily WINDOW past AS (ORDER BY feed_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
