SELECT 1 AS chart, rank AS position, label, popularity_score AS value FROM leaderboard
UNION ALL SELECT 2, position, department, n_people FROM departments_by_size
UNION ALL SELECT 3, rank() OVER (ORDER BY gender), gender, n_people FROM share_of_total
UNION ALL SELECT 4, position, department, avg_popularity FROM departments_by_avg
UNION ALL SELECT 5, position, department, pct_female FROM diversity_ranking
UNION ALL SELECT 6, bin + 1, bin::VARCHAR, n FROM score_histogram
UNION ALL
SELECT 7, 4 * (position - 1) + unnest([1, 2, 3, 4]),
       department || '|' || unnest(['female', 'male', 'non_binary', 'not_specified']),
       unnest([female, male, non_binary, not_specified])
FROM department_gender_pivot
UNION ALL SELECT 8, position, popularity_tier, n FROM tier_summary
UNION ALL
SELECT 9, rank() OVER (ORDER BY gender, position), label, popularity_score FROM top_ten_by_gender
