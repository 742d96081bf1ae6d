-- The hashed crosswalk, without its ids.
SELECT md5(l.ehb_id::VARCHAR) AS ehb_id, l.ehb_id AS ehb_id_int, external_system_id, external_id,
       organization_id, organization_subject_id, created, dob
FROM link_table l
