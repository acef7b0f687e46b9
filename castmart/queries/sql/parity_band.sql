SELECT
    *,
    CASE WHEN pct_female < 20 THEN 'red' WHEN pct_female < 35 THEN 'orange' ELSE 'green' END
        AS parity_band,
    pct_female - 50 AS parity_gap
FROM department_pct_female
