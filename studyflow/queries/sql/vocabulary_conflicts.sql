-- The type codes in use that do not have exactly one allowed description.
WITH used AS (
    SELECT 'primary' AS code_role, u_sample_type AS code, count(*) AS aliquots,
           '^(TISS|CELN|CSF|BLD)$|PENN' AS denied
    FROM aliquot_user GROUP BY ALL
    UNION ALL
    SELECT 'secondary', u_secondary_sample_type, count(*), '^(Frozen Media|FFRZ|FFZM)$|^EDTA P|PENN'
    FROM aliquot_user GROUP BY ALL
), counted AS (
    SELECT code_role, code, aliquots, count(DISTINCT phrase_description) AS descriptions,
           count(DISTINCT phrase_description)
               FILTER (NOT regexp_matches(phrase_description, denied)) AS allowed
    FROM used LEFT JOIN phrase_entry ON phrase_name = code AND phrase_description <> ''
    WHERE code <> ''
    GROUP BY ALL
)
SELECT code_role, code,
       CASE WHEN descriptions = 0 THEN 'undescribed' WHEN allowed = 0 THEN 'denied' ELSE 'ambiguous'
       END AS problem,
       descriptions, allowed, aliquots
FROM counted
WHERE allowed <> 1
