-- The visit measurements that are no numbers.
SELECT export_id, record_no, column_name, study_id, answer[column_name] AS cell
FROM (
    SELECT *, unnest(['height', 'weight', 'prealb_b', 'creat_b', 'chol_b', 'transferrin_b'])
        AS column_name
    FROM form_answers
    WHERE form_name = 'baseline_visit_data' AND form_status IS NOT NULL
)
WHERE cell IS NOT NULL AND NOT if(
    column_name IN ('height', 'weight'),
    regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS INTEGER) IS NOT NULL,
    regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE)
