SELECT popularity, round(popularity::VARCHAR::DECIMAL(30, 22), 4)::DOUBLE AS popularity_score
FROM raw_people
