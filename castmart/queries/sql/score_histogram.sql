WITH extent AS (
    SELECT if(min(units) = max(units), 5000, 0) AS margin, min(units) - margin AS lo,
           max(units) + margin - lo AS span, avg(units) / 10000 AS mean_score
    FROM people HAVING count(units) > 0
), bins AS (
    SELECT bin::INT AS bin, 50 * lo + bin * span AS edge, span, mean_score
    FROM extent, range(50) AS numbers (bin)
)
SELECT bin, edge / 500000 AS bin_lo, (edge + span) / 500000 AS bin_hi, count(units) AS n, mean_score
FROM bins LEFT JOIN people ON 50 * units >= edge AND 50 * units < edge + span + (bin = 49)::INT
GROUP BY ALL
