-- Each genomic sample with the one staged group that its text names, then the groups left over.
WITH typed AS (
    SELECT *, regexp_replace(lower(trim(sdg_id, e' \t\n\r')), '^0*(\d+)(\.0+)?$', '\1') AS label
    FROM cbio_sample
), fits AS (
    SELECT internal_id, min(g.sdg_id) AS group_id, count(*) AS groups
    FROM typed JOIN specimen_groups g
      ON label <> '' AND label IN (g.sdg_id::VARCHAR, lower(trim(g.sample_subject_id)))
    GROUP BY ALL
)
SELECT g.sdg_id, s.internal_id, stable_id, s.sdg_id AS group_label, sample_type, patient_id,
       type_of_cancer, cancer_study_identifier,
       CASE WHEN s.internal_id IS NULL THEN 'not_sequenced' WHEN groups = 1 THEN 'linked'
            WHEN groups > 1 THEN 'ambiguous' ELSE 'unknown_group' END AS outcome,
       sample_subject_id, collection_site
FROM typed s
LEFT JOIN fits USING (internal_id)
FULL JOIN specimen_groups g ON g.sdg_id = if(groups = 1, group_id, NULL)
