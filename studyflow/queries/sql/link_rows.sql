-- The loadable records of all envelopes, typed, beside their place in the feed.
SELECT source_id, response_id, fetched_at, age, arrival, subject_no, record_no,
       try_cast(subject_id AS INTEGER) AS ehb_id,
       try_cast(external_system_id AS INTEGER) AS external_system_id,
       record_id[:30] AS external_id,
       organization_id::VARCHAR AS organization_id,
       organization_subject_id[:30] AS organization_subject_id,
       try_cast(dob AS DATE) AS dob,
       try_cast(regexp_extract(created, '^.{19}(\.\d+)?') AS TIMESTAMP) AS created
FROM link_candidates
WHERE reason IS NULL
