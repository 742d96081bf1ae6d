-- The published visits, without their ids.
SELECT * EXCLUDE (export_id, record_no) FROM visit_records
