-- The record ids with more than one crosswalk row.
SELECT external_id, count(*) AS link_rows, count(DISTINCT ehb_id) AS subjects,
       count(DISTINCT external_system_id) AS systems,
       CASE WHEN subjects = 1 THEN 'repeated' WHEN max(in_system) > 1 THEN 'same_system'
            ELSE 'cross_system' END AS conflict
FROM (
    SELECT *,
           count(DISTINCT ehb_id) OVER (PARTITION BY external_id, external_system_id) AS in_system
    FROM link_table
)
GROUP BY external_id
HAVING link_rows > 1
