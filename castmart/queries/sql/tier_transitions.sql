SELECT later.week_start, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS n_people,
       count(*) / sum(count(*)) OVER (PARTITION BY later.week_start, earlier.tier) AS share_of_from
FROM last_of_week AS earlier
JOIN last_of_week AS later
  ON later.person_id = earlier.person_id AND later.week_start = earlier.week_start + 7
GROUP BY later.week_start, earlier.tier, later.tier
