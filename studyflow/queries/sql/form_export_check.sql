-- Each export's outcome, width and number of records.
SELECT export_id, project, form_name,
       CASE WHEN malformed THEN 'malformed' WHEN len(lines) = 0 THEN 'empty'
            WHEN value_mode <> 'label' THEN 'raw' WHEN expected IS NULL THEN 'unknown_form'
            WHEN len(lines[1]) > expected THEN 'too_wide'
            WHEN len(lines[1]) < expected THEN 'narrow'
            ELSE 'ok' END AS outcome,
       if(malformed, NULL, coalesce(len(lines[1]), 0))::INTEGER AS width,
       if(malformed, NULL, len(lines[2:])) AS records
FROM parsed_exports
LEFT JOIN (SELECT project, form_name, count(*) AS expected FROM form_schemas GROUP BY ALL)
    USING (project, form_name)
