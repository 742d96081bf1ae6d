-- The study's staged aliquots.
SELECT * EXCLUDE (study) FROM aliquots_by_study WHERE study = '7316'
