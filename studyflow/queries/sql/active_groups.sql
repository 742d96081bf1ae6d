-- The active sample groups of all studies.
SELECT u_sd_study_name AS study, sdg_id, nullif(name, '') AS sample_subject_id,
       nullif(g.external_reference, '') AS external_reference,
       nullif(u_collection_site, '') AS collection_site,
       if(g.external_reference = '0', sample_subject_id,
          lpad(nullif(g.external_reference, ''), 16, ' ')) AS potential_universal_id
FROM sdg g JOIN sdg_user USING (sdg_id)
WHERE status NOT IN ('', 'X', 'U', 'S') AND u_sd_study_name <> ''
