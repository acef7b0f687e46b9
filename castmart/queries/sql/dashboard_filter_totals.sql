SELECT department, gender, popularity_tier, count(*) AS n_people,
       avg(popularity_score) AS avg_score, median(popularity_score) AS median_score,
       max(popularity_score) AS max_score
FROM people GROUP BY CUBE (department, gender, popularity_tier) HAVING count(*) > 0
