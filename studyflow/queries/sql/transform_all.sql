-- Each subject's rows in the published tables.
SELECT ehb_id, research_id,
       (SELECT count(*) FROM pseudonymized_link t WHERE t.ehb_id = s.ehb_id) AS link_rows,
       (SELECT count(*) FROM subject_table t WHERE t.ehb_id = s.ehb_id) AS subject_rows,
       (SELECT count(*) FROM meal_table t WHERE t.ehb_id = s.ehb_id) AS meal_rows,
       (SELECT count(*) FROM visit_table t WHERE t.ehb_id = s.ehb_id) AS visit_rows,
       (SELECT count(*) FROM visit_medications t WHERE t.ehb_id = s.ehb_id) AS medication_rows
FROM portal_subject s
