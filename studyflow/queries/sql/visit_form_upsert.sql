-- The latest visit record per record id and event.
SELECT study_id, event AS redcap_event_name, export_id, exported_at, cells,
       count(*) OVER visit AS versions
FROM form_answers JOIN (SELECT DISTINCT export_id, exported_at FROM form_exports) USING (export_id)
WHERE form_name = 'baseline_visit_data' AND study_id IS NOT NULL AND event IS NOT NULL
WINDOW visit AS (PARTITION BY study_id, event)
QUALIFY row_number() OVER (visit ORDER BY exported_at DESC, export_id DESC, record_no DESC) = 1
