-- The medications taken together at a visit.
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY med_type) AS alone,
           dense_rank() OVER (ORDER BY ehb_id, visit_id, visit_type) AS visit_no
    FROM (SELECT DISTINCT * FROM visit_medications)
)
SELECT a.med_type AS med_a, b.med_type AS med_b, count(*) AS visits,
       count(DISTINCT a.ehb_id) AS subjects,
       count(*) * (SELECT max(visit_no) FROM taken) / (a.alone * b.alone) AS lift
FROM taken a JOIN taken b ON a.visit_no = b.visit_no AND a.med_type < b.med_type
GROUP BY a.med_type, b.med_type, a.alone, b.alone
