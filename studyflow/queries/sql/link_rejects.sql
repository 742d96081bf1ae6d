-- The crosswalk rows that cannot be loaded.
SELECT response_id, subject_id, c.external_system_id, record_id, reason
FROM link_candidates c JOIN protocol_sources_scan USING (source_id)
WHERE age = 1 AND reason IS NOT NULL
