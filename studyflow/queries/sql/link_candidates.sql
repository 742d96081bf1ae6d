-- Every record of every subject entry, with the first rule that it breaks.
SELECT *,
       CASE WHEN try_cast(subject_id AS INTEGER) IS NULL
              OR try_cast(external_system_id AS INTEGER) IS NULL THEN 'id_range'
            WHEN length(rtrim(record_id, ' ')) > 30
              OR length(rtrim(organization_subject_id, ' ')) > 30 THEN 'too_long'
            WHEN NOT regexp_full_match(dob, '\d{4}-\d\d-\d\d') OR dob LIKE '0000%'
              OR try_cast(dob AS DATE) IS NULL THEN 'bad_dob'
            WHEN NOT regexp_full_match(created, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}'
                                                || '(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
              OR created LIKE '0000%' OR try_cast(created[:10] AS DATE) IS NULL THEN 'bad_created'
       END AS reason
FROM (
    SELECT * EXCLUDE (record),
           coalesce((record ->> 'external_system_id')::BIGINT, 0) AS external_system_id,
           coalesce(record ->> 'record_id', '') AS record_id,
           coalesce(record ->> 'created', '') AS created
    FROM (
        SELECT * EXCLUDE (records), unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM sightings
    )
)
