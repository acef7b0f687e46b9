SELECT * FROM raw_people
