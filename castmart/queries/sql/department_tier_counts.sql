SELECT department, n_high_tier, n_medium_tier, n_low_tier FROM dim_department_stats
