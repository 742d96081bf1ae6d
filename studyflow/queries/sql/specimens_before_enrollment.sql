-- The collections made before their subject enrolled.
SELECT ehb_id, visit_id, enrolled_on, (enrolled_on - visit_time_date)::INTEGER AS days_early,
       (SELECT count(available_flag) FROM specimen_aliquots t WHERE t.visit_id = c.visit_id)
           AS available
FROM owned_collections c JOIN enrollment_days USING (ehb_id)
WHERE visit_time_date < enrolled_on
