-- The days from collection to receipt, per site and type.
SELECT collection_site, sample_type, aliquots, aliquots - len(delays) AS impossible,
       delays[(len(delays) + 1) // 2] AS median_days,
       delays[(95 * len(delays) + 99) // 100] AS p95_days, delays[-1] AS max_days
FROM (
    SELECT collection_site, sample_type, count(*) AS aliquots,
           list_sort(list_filter(
               list((received_on::DATE - collect_date_time::DATE)::INTEGER), lambda d: d >= 0
           )) AS delays
    FROM specimen_aliquots
    WHERE received_on IS NOT NULL AND collect_date_time IS NOT NULL
    GROUP BY collection_site, sample_type
)
