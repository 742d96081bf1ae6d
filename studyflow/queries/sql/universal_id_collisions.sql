-- The universal ids that several staged groups share.
SELECT potential_universal_id, count(*) AS groups,
       count(DISTINCT external_reference) AS distinct_references,
       count(DISTINCT collection_site) AS sites, min(sdg_id) AS first_sdg_id,
       distinct_references > 1 AS by_formatting
FROM specimen_groups
GROUP BY potential_universal_id
HAVING count(*) > 1
