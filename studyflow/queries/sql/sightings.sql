-- Every subject entry of every decodable envelope.
SELECT * EXCLUDE (entry),
       coalesce((entry ->> 'id')::BIGINT, 0) AS subject_id,
       coalesce(entry ->> 'first_name', '') AS first_name,
       coalesce(entry ->> 'last_name', '') AS last_name,
       coalesce((entry ->> 'organization_id')::BIGINT, 0) AS organization_id,
       coalesce(entry ->> 'organization_subject_id', '') AS organization_subject_id,
       coalesce(entry ->> 'dob', '') AS dob,
       json_extract(entry, '$.external_records[*]') AS records
FROM (
    SELECT * EXCLUDE (doc),
           unnest(json_extract(doc, '$.subjects[*]')) AS entry,
           generate_subscripts(json_extract(doc, '$.subjects[*]'), 1) AS subject_no
    FROM envelopes
)
