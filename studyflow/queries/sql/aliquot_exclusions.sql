-- The first rule that keeps each missing aliquot out of the inventory.
SELECT tube.aliquot_id,
       CASE WHEN sample_user.sample_id IS NULL THEN 'no_sample'
            WHEN sdg_user.sdg_id IS NULL THEN 'no_group'
            WHEN u_sd_study_name IS DISTINCT FROM '7316' THEN 'other_study'
            WHEN coalesce(sdg.status, '') IN ('', 'X', 'U', 'S') THEN 'inactive_group'
            WHEN coalesce(tube.status, '') IN ('', 'X', 'U', 'S') THEN 'inactive_aliquot'
            WHEN tube.aliquot_id NOT IN (SELECT aliquot_id FROM aliquot_user) THEN 'no_details'
            WHEN tube.aliquot_id NOT IN (SELECT aliquot_id FROM vocabulary_lookup) THEN 'no_type'
            WHEN tube.aliquot_id IN (SELECT aliquot_id FROM aliquot_measures WHERE unreadable)
                THEN 'unreadable'
            WHEN coalesce(tube.name, '') = ''
              OR tube.name IN (SELECT aliquot_name FROM check_primary_key) THEN 'bad_name'
            ELSE 'too_long' END AS reason
FROM aliquot tube
LEFT JOIN lab_sample ON lab_sample.sample_id = tube.sample_id
LEFT JOIN sample_user ON sample_user.sample_id = lab_sample.sample_id
LEFT JOIN sdg ON sdg.sdg_id = lab_sample.sdg_id
LEFT JOIN sdg_user ON sdg_user.sdg_id = sdg.sdg_id
WHERE tube.aliquot_id NOT IN (SELECT aliquot_id FROM specimen_aliquots)
