-- The readings more than three interquartile ranges outside the quartiles.
WITH observations AS (
    SELECT DISTINCT measure, visit_id, visit_type, reading FROM visit_readings
), quartiles AS (
    SELECT measure, list_sort(list(reading))[(count(*) + 3) // 4] AS q1,
           list_sort(list(reading))[(3 * count(*) + 3) // 4] AS q3
    FROM observations
    GROUP BY measure
)
SELECT *
FROM observations JOIN quartiles USING (measure)
WHERE reading < q1 - 3 * (q3 - q1) OR reading > q3 + 3 * (q3 - q1)
