SELECT count(*) AS n_rows, 9980::BIGINT AS expected_rows, count(*) - 9980 AS difference
FROM raw_people HAVING count(*) <> 9980
