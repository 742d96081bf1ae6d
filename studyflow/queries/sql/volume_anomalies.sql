-- The staged aliquots with impossible or misleading volumes.
SELECT aliquot_name, location_id, volume_received, volume_remaining,
       CASE WHEN volume_received < 0 OR volume_remaining < 0 THEN 'negative'
            WHEN volume_remaining > volume_received THEN 'more_than_received'
            WHEN volume_remaining = 0 AND available_flag = 'Y' THEN 'available_but_empty'
       END AS problem
FROM specimen_aliquots
WHERE problem IS NOT NULL
