-- The aliquot names that are repeated or null among the study's candidates.
SELECT aliquot_name, count(*) AS candidates, count(DISTINCT aliquot_id) AS aliquots,
       count(DISTINCT parent_aliquot_id) AS parents,
       count(DISTINCT full_sample_type_desc) AS descriptions
FROM aliquot_candidates
WHERE study = '7316'
GROUP BY ALL
HAVING candidates > 1 OR aliquot_name IS NULL
