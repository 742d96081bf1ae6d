-- The study's staged sample groups.
SELECT * EXCLUDE (study) FROM groups_by_study WHERE study = '7316'
