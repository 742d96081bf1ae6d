-- New and cumulative enrollments per organization and month.
WITH members AS (
    SELECT DISTINCT organization_id, ehb_id, date_trunc('month', enrolled_on)::DATE AS joined
    FROM enrollment_days JOIN pseudonymized_link USING (ehb_id)
), calendar AS (
    SELECT organization_id,
           unnest(generate_series(min(joined), max(joined), INTERVAL 1 MONTH))::DATE AS month_start
    FROM members
    GROUP BY organization_id
)
SELECT organization_id, month_start, count(*) FILTER (joined = month_start) AS enrolled,
       count(*) FILTER (joined <= month_start) AS enrolled_so_far
FROM calendar JOIN members USING (organization_id)
GROUP BY ALL
