-- The stock by unit, type and site, with subtotals.
SELECT (3 - bit_count(grouping(vol_units, sample_type, collection_site)))::INTEGER AS level,
       vol_units, sample_type, collection_site, count(*) AS aliquots,
       count(DISTINCT sdg_id) AS groups, count(available_flag) AS available,
       count(disposed_flag) AS disposed,
       if(grouping(vol_units) = 1, NULL,
          sum(if(available_flag = 'Y' AND volume_remaining > 0, volume_remaining, 0))
       ) AS available_volume
FROM specimen_aliquots
GROUP BY ROLLUP (vol_units, sample_type, collection_site)
HAVING count(*) > 0
