-- The null and dangling values of each foreign key.
WITH foreign_keys(table_name, column_name, target_table, used, defined) AS (
    VALUES
    ('sdg', 'sdg_id', 'sdg_user',
     ARRAY(SELECT sdg_id FROM sdg), ARRAY(SELECT sdg_id FROM sdg_user)),
    ('lab_sample', 'sdg_id', 'sdg',
     ARRAY(SELECT sdg_id FROM lab_sample), ARRAY(SELECT sdg_id FROM sdg)),
    ('lab_sample', 'sample_id', 'sample_user',
     ARRAY(SELECT sample_id FROM lab_sample), ARRAY(SELECT sample_id FROM sample_user)),
    ('aliquot', 'sample_id', 'lab_sample',
     ARRAY(SELECT sample_id FROM aliquot), ARRAY(SELECT sample_id FROM lab_sample)),
    ('aliquot', 'aliquot_id', 'aliquot_user',
     ARRAY(SELECT aliquot_id FROM aliquot), ARRAY(SELECT aliquot_id FROM aliquot_user)),
    ('aliquot', 'unit_id', 'lab_unit',
     ARRAY(SELECT unit_id FROM aliquot), ARRAY(SELECT unit_id FROM lab_unit)),
    ('aliquot_formulation', 'parent_aliquot_id', 'aliquot',
     ARRAY(SELECT parent_aliquot_id FROM aliquot_formulation),
     ARRAY(SELECT aliquot_id FROM aliquot)),
    ('aliquot_formulation', 'child_aliquot_id', 'aliquot',
     ARRAY(SELECT child_aliquot_id FROM aliquot_formulation),
     ARRAY(SELECT aliquot_id FROM aliquot))
), dangling AS (
    SELECT table_name, column_name, count(id) AS uses, count(DISTINCT id) AS ids
    FROM (SELECT table_name, column_name, unnest(used) AS id FROM foreign_keys)
    ANTI JOIN (SELECT table_name, column_name, unnest(defined) AS id FROM foreign_keys)
        USING (table_name, column_name, id)
    GROUP BY ALL
)
SELECT table_name, column_name, target_table, len(used) AS row_count,
       len(used) - list_count(used) AS null_rows, coalesce(uses, 0) AS dangling_rows,
       coalesce(ids, 0) AS dangling_ids
FROM foreign_keys LEFT JOIN dangling USING (table_name, column_name)
