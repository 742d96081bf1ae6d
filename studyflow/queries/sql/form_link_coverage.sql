-- Each form's records by their number of crosswalk rows.
WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
), matched AS (
    SELECT form_name, study_id,
           (SELECT count(*) FROM link_table WHERE external_id = study_id) AS matches,
           translate(trim(study_id, ' '), (FROM letters), lower((FROM letters))) IN (
               SELECT translate(trim(external_id, ' '), (FROM letters), lower((FROM letters)))
               FROM link_table
           ) AS nearly
    FROM form_answers
)
SELECT form_name, count(*) AS records, count(*) FILTER (study_id IS NULL) AS no_id,
       count(study_id) FILTER (matches = 0) AS unlinked,
       count(*) FILTER (matches = 1) AS linked_once, count(*) FILTER (matches > 1) AS linked_many,
       sum(matches)::BIGINT AS joined_rows, count(*) FILTER (matches = 0 AND nearly) AS near_misses
FROM matched
GROUP BY ALL
