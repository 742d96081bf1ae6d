-- Every successful subject envelope; doc is null if it cannot be decoded.
SELECT split_part(url_path, '/', 2)::BIGINT AS source_id, response_id, fetched_at, age, arrival,
       CASE WHEN json_type(doc) = 'OBJECT'
           AND list_has_all(['ARRAY', 'NULL'], flatten([
               [json_type(doc, '$.subjects')], json_type(doc, '$.subjects[*].external_records')]))
           AND list_has_all(['OBJECT', 'NULL'], flatten([
               json_type(doc, '$.subjects[*]'),
               json_type(doc, '$.subjects[*].external_records[*]')]))
           AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], flatten([
               [json_type(doc, '$.count')],
               json_type(doc, '$.subjects[*].id'),
               json_type(doc, '$.subjects[*].organization_id'),
               json_type(doc, '$.subjects[*].external_records[*].id'),
               json_type(doc, '$.subjects[*].external_records[*].subject_id'),
               json_type(doc, '$.subjects[*].external_records[*].external_system_id'),
               json_type(doc, '$.subjects[*].external_records[*].label_id')]))
           AND list_has_all(['VARCHAR', 'NULL'], flatten([
               json_type(doc, '$.subjects[*].first_name'),
               json_type(doc, '$.subjects[*].last_name'),
               json_type(doc, '$.subjects[*].organization_subject_id'),
               json_type(doc, '$.subjects[*].dob'),
               json_type(doc, '$.subjects[*].modified'),
               json_type(doc, '$.subjects[*].created'),
               json_type(doc, '$.subjects[*].external_records[*].record_id'),
               json_type(doc, '$.subjects[*].external_records[*].modified'),
               json_type(doc, '$.subjects[*].external_records[*].created'),
               json_type(doc, '$.subjects[*].external_records[*].path')]))
       THEN doc END AS doc
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM answered)
WHERE regexp_full_match(url_path, 'protocoldatasources/\d+/subjects/')
