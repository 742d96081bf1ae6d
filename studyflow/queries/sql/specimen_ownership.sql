-- Each staged group's subjects, and whether one of them has its chart number.
SELECT sdg_id, sample_subject_id, count(DISTINCT ehb_id) AS subjects,
       CASE WHEN subjects = 0 THEN 'no_subject' WHEN subjects > 1 THEN 'several_subjects'
            WHEN bool_or(chart = lower(trim(external_reference, ' '))) THEN 'confirmed'
            WHEN count(chart) = 0 THEN 'no_chart_number' ELSE 'chart_differs' END AS outcome
FROM specimen_groups
LEFT JOIN (SELECT *, nullif(lower(trim(organization_subject_id, ' ')), '') AS chart FROM link_table)
    ON external_id = sample_subject_id
GROUP BY sdg_id, sample_subject_id
