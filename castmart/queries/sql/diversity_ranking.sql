SELECT rank() OVER (ORDER BY pct_female, department) AS position, *
FROM min_group_size JOIN parity_band USING (department)
