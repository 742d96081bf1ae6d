-- One summary row per subject.
SELECT ehb_id, research_id, enrolled_on,
       (SELECT count(DISTINCT visit_type) FROM visit_table t WHERE t.ehb_id = s.ehb_id)
           AS visit_types,
       (SELECT min(weight) FROM visit_table t WHERE t.ehb_id = s.ehb_id) AS min_weight,
       (SELECT max(weight) FROM visit_table t WHERE t.ehb_id = s.ehb_id) AS max_weight,
       list_sort(ARRAY(SELECT DISTINCT med_type FROM visit_medications t WHERE t.ehb_id = s.ehb_id))
           AS medications,
       (SELECT count(*) FROM owned_aliquots t WHERE t.ehb_id = s.ehb_id) AS aliquots,
       (SELECT count(available_flag) FROM owned_aliquots t WHERE t.ehb_id = s.ehb_id) AS available
FROM portal_subject s LEFT JOIN enrollment_days USING (ehb_id)
