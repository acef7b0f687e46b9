SELECT person_sk, person_name, department, gender, popularity_score, popularity_tier
FROM people
WHERE department IN ('Acting', 'Directing', 'Writing') AND gender IN ('female', 'non_binary')
  AND popularity_tier IN ('high', 'low') AND popularity_score BETWEEN 2 AND 20
