-- The exact numbers of donors per type code, by year and overall.
SELECT u_sample_type AS sample_type_code, year(tube.received_on)::INTEGER AS received_year,
       count(*) AS aliquots, count(DISTINCT sdg_id) AS donors
FROM aliquot tube JOIN aliquot_user USING (aliquot_id) JOIN lab_sample USING (sample_id)
WHERE tube.received_on IS NOT NULL AND u_sample_type <> '' AND sdg_id IS NOT NULL
GROUP BY GROUPING SETS ((sample_type_code, received_year), (sample_type_code))
