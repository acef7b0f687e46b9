SELECT
    rank() OVER (ORDER BY max(units) DESC NULLS LAST) AS position,
    popularity_tier,
    count(*) AS n,
    round(sum(units) / (100 * count(units))) / 100 AS avg_pop,
    round(min(units) / 100) / 100 AS min_pop,
    round(max(units) / 100) / 100 AS max_pop,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_total
FROM people GROUP BY popularity_tier
