SELECT observed_on AS score_date, department, count(*) AS n_readings,
       count(*) FILTER (tier = 'high') AS n_high_tier, avg(score) AS avg_score,
       max(score) AS max_score
FROM scored_readings WHERE loaded_at <= observed_at + INTERVAL 48 HOURS GROUP BY ALL
