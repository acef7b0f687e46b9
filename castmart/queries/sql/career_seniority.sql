SELECT person_name, popularity_score, career_seniority FROM dashboard_fields
