-- The visits' non-null measurements, one to a row.
SELECT ehb_id, visit_id, visit_type, measure, reading
FROM visit_table
UNPIVOT (reading FOR measure IN (height, weight, prealbumin, creatine, total_chol, transferrin))
