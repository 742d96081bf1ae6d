-- The data sources in each protocol's latest listing.
SELECT protocol_id,
       source_no::INTEGER AS source_no,
       coalesce((source ->> 'id')::BIGINT, 0) AS source_id,
       coalesce((source ->> '$.datasource.ehb_service_es_id')::BIGINT, 0) AS external_system_id,
       coalesce(source ->> 'display_label', '') AS display_label,
       coalesce((source ->> 'max_records_per_subject')::BIGINT, 0) AS max_records_per_subject,
       coalesce((source ->> 'authorized')::BOOLEAN, false) AS authorized
FROM (
    SELECT split_part(url_path, '/', 2)::BIGINT AS protocol_id,
           unnest(json_extract(doc, '$[*]')) AS source,
           generate_subscripts(json_extract(doc, '$[*]'), 1) AS source_no
    FROM (SELECT url_path, try_cast(body AS JSON) AS doc FROM answered WHERE age = 1)
    WHERE regexp_full_match(url_path, 'protocols/\d+/data_sources/')
      AND json_type(doc) = 'ARRAY'
      AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
      AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*].datasource'))
      AND list_has_all(['BOOLEAN', 'NULL'], json_type(doc, '$[*].authorized'))
      AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], flatten([
          json_type(doc, '$[*].id'), json_type(doc, '$[*].driver'),
          json_type(doc, '$[*].max_records_per_subject'), json_type(doc, '$[*].datasource.id'),
          json_type(doc, '$[*].datasource.ehb_service_es_id')]))
      AND list_has_all(['VARCHAR', 'NULL'], flatten([
          json_type(doc, '$[*].protocol'), json_type(doc, '$[*].path'),
          json_type(doc, '$[*].display_label'), json_type(doc, '$[*].datasource.name'),
          json_type(doc, '$[*].datasource.url'), json_type(doc, '$[*].datasource.desc_help'),
          json_type(doc, '$[*].datasource.description')]))
)
