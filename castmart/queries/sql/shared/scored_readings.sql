SELECT * FROM readings WHERE NOT is_removed AND popularity IS NOT NULL
