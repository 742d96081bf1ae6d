-- The links that differ between the listed sources' first and latest envelopes.
SELECT ehb_id, external_system_id, external_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed'
       END AS change,
       old_rows, new_rows
FROM (
    SELECT ehb_id, l.external_system_id, external_id,
           count(*) FILTER (arrival = 1) AS old_rows,
           count(*) FILTER (age = 1) AS new_rows,
           list_sort(list(DISTINCT details) FILTER (arrival = 1)) AS old_details,
           list_sort(list(DISTINCT details) FILTER (age = 1)) AS new_details
    FROM (
        SELECT *, (organization_id, organization_subject_id, dob, created) AS details FROM link_rows
    ) l JOIN protocol_sources_scan USING (source_id)
    GROUP BY ALL
)
WHERE old_details IS DISTINCT FROM new_details
