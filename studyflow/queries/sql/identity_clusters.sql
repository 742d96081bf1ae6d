-- The subjects connected by shared records or chart numbers.
WITH RECURSIVE ties AS (
    SELECT a.ehb_id AS one, b.ehb_id AS other
    FROM link_table a JOIN link_table b USING (external_system_id, external_id)
    WHERE external_id <> ''
    UNION
    SELECT a.ehb_id, b.ehb_id
    FROM link_table a JOIN link_table b USING (organization_id, organization_subject_id)
    WHERE organization_subject_id <> ''
), reach AS (
    SELECT ehb_id, ehb_id AS reached FROM link_table
    UNION
    SELECT ehb_id, other FROM reach JOIN ties ON one = reached
)
SELECT ehb_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
