-- The staged crosswalk, without its ids, which may be dealt in any order.
SELECT ehb_id, l.external_system_id, external_id, organization_id, organization_subject_id, dob,
       created
FROM link_rows l JOIN protocol_sources_scan USING (source_id)
WHERE age = 1
