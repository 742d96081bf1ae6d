-- The subjects per combination of demographic traits.
SELECT sex, race, ethnicity, num_children, year(entered_day)::INTEGER AS enrolled_year,
       count(DISTINCT ehb_id) AS subjects, count(DISTINCT ehb_id) < 5 AS at_risk
FROM enrollments
GROUP BY ALL
