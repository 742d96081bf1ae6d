-- The subjects' changes from their baseline, per measure and later visit.
WITH means AS (
    SELECT ehb_id, measure, visit_type, avg(DISTINCT reading) AS reading
    FROM visit_readings
    WHERE measure <> 'height'
    GROUP BY ALL
)
SELECT measure, later.visit_type, count(*) AS subjects,
       avg(later.reading - base.reading) AS mean_change,
       stddev_samp(later.reading - base.reading) AS sd_change
FROM means base JOIN means later USING (ehb_id, measure)
WHERE base.visit_type = 'Baseline' AND later.visit_type <> 'Baseline'
GROUP BY ALL
