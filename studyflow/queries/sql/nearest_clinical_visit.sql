-- Each collection's nearest clinical visit within 30 days.
SELECT c.ehb_id, visit_id, export_id, record_no, event AS visit_type,
       (seen - visit_time_date)::INTEGER AS days_apart
FROM owned_collections c
LEFT JOIN (
    SELECT ehb_id, export_id, record_no, event, try_cast(answer['visit_date'] AS DATE) AS seen
    FROM form_answers JOIN pseudonymized_link ON external_id = study_id
    WHERE form_name = 'baseline_visit_data' AND form_status IS NOT NULL
      AND regexp_full_match(answer['visit_date'], '\d{4}-\d\d-\d\d')
) v ON v.ehb_id = c.ehb_id AND seen BETWEEN visit_time_date - 30 AND visit_time_date + 30
QUALIFY row_number() OVER (
    PARTITION BY c.ehb_id, visit_id ORDER BY abs(days_apart), seen, export_id DESC, record_no DESC
) = 1
