SELECT metric, value
FROM mart_global_kpis, (VALUES
    ('total_people', total_people::VARCHAR),
    ('n_departments', n_departments::VARCHAR),
    ('avg_popularity_score', avg_popularity_score::DECIMAL(10, 3)::VARCHAR),
    ('max_popularity_score', max_popularity_score::DECIMAL(10, 3)::VARCHAR),
    ('pct_female', pct_female::DECIMAL(5, 2)::VARCHAR),
    ('n_high_tier', n_high_tier::VARCHAR),
    ('top_person_name', top_person_name)
) AS metrics (metric, value)
