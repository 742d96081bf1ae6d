-- Every cell of every lab candidate, with its length, its width and whether it is required.
WITH cells AS (
    SELECT study, table_name, row_id, key AS column_name, type, value ->> '$' AS cell
    FROM (
        SELECT study, 'specimen_groups' AS table_name, sdg_id AS row_id, to_json(c) AS candidate
        FROM group_candidates c
        UNION ALL
        SELECT study, 'specimen_visits', visit_id, to_json(c) FROM visit_candidates c
        UNION ALL
        SELECT study, 'specimen_aliquots', aliquot_id, to_json(c) FROM aliquot_candidates c
    ), LATERAL json_each(candidate)
    WHERE key NOT IN ('study', 'unreadable')
)
SELECT *, length(if(type = 'VARCHAR', rtrim(cell, ' '), ltrim(cell, '-')))::INTEGER AS found,
       CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN 16
            WHEN column_name IN ('disposed', 'disposed_flag', 'available_flag') THEN 1
            WHEN column_name IN ('collection_site', 'tissue_type', 'conc_units') THEN 30
            WHEN column_name IN ('sample_subject_id', 'sample_subject_name', 'external_reference',
                                 'potential_universal_id', 'aliquot_name', 'vol_units') THEN 255
            WHEN column_name IN ('visit_description', 'sample_type', 'secondary_sample_type',
                                 'full_sample_type_desc') THEN 4000
            ELSE 2000 END AS allowed,
       CASE table_name
           WHEN 'specimen_groups' THEN column_name NOT IN ('external_reference', 'collection_site')
           WHEN 'specimen_visits' THEN column_name <> 'visit_description'
           ELSE column_name IN ('aliquot_id', 'aliquot_name', 'visit_id') END AS required
FROM cells
