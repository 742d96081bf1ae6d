-- Each study's staged rows.
SELECT study,
       (SELECT count(*) FROM groups_by_study t WHERE t.study = s.study) AS groups,
       (SELECT count(*) FROM visits_by_study t WHERE t.study = s.study) AS visits,
       (SELECT count(*) FROM aliquots_by_study t WHERE t.study = s.study) AS aliquots,
       (SELECT count(available_flag) FROM aliquots_by_study t WHERE t.study = s.study) AS available
FROM (SELECT DISTINCT u_sd_study_name AS study FROM sdg_user WHERE u_sd_study_name <> '') s
