-- The inventory in the order of its export.
SELECT row_number() OVER (ORDER BY aliquot_id) AS record_no, aliquot_id, aliquot_name, received_on,
       potential_universal_id, draw_note
FROM specimen_aliquots
