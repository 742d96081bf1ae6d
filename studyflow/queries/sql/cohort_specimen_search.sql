-- The usable blood of subjects on corticosteroids who have had a low prealbumin.
SELECT research_id, aliquot_name, lowest_prealbumin, visit_name, volume_remaining, location_id
FROM owned_aliquots
JOIN portal_subject USING (ehb_id)
JOIN (SELECT ehb_id, min(prealbumin) AS lowest_prealbumin FROM visit_table GROUP BY 1)
    USING (ehb_id)
WHERE lowest_prealbumin < 22
  AND ehb_id IN (SELECT ehb_id FROM visit_medications WHERE med_type = 'Corticosteroid')
  AND available_flag = 'Y' AND sample_type = 'Blood'
  AND vol_units = 'mL' AND volume_remaining >= 0.5
