SELECT person_name, gender, is_underrepresented FROM dashboard_fields
