SELECT * EXCLUDE (department) FROM share_of_total JOIN group_profiles USING (gender, n_people)
