-- All remaining volumes per type code and unit, in ascending order.
SELECT nullif(u_sample_type, '') AS sample_type_code, unit_id,
       list_sort(list(volume_remaining)) AS volumes
FROM aliquot JOIN aliquot_user USING (aliquot_id) JOIN aliquot_measures USING (aliquot_id)
WHERE volume_remaining IS NOT NULL
GROUP BY ALL
