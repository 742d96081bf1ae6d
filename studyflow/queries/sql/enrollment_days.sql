-- Each subject's earliest real enrollment date.
SELECT ehb_id, min(entered_day) AS enrolled_on
FROM enrollments
WHERE entered_day IS NOT NULL
GROUP BY ALL
