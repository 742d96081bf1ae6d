-- The study's staged collection visits.
SELECT * EXCLUDE (study) FROM visits_by_study WHERE study = '7316'
