-- The published demographics, with the enrollment date where it is a real one.
SELECT *,
       CASE WHEN regexp_full_match(date_enrolled, '\d{4}-\d\d-\d\d') AND date_enrolled >= '0001'
            THEN try_cast(date_enrolled AS DATE) END AS entered_day
FROM subject_table
