SELECT rank() OVER (ORDER BY n_people DESC, department) AS position, department,
       n_female AS female, n_male AS male, n_non_binary AS non_binary,
       n_not_specified AS not_specified, n_people AS total
FROM department_gender_counts
