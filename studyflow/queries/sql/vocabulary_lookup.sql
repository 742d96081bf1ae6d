-- The allowed descriptions of each aliquot's two type codes.
WITH phrases AS (
    SELECT nullif(phrase_name, '') AS code, nullif(phrase_description, '') AS meaning
    FROM phrase_entry
)
SELECT DISTINCT aliquot_id, u_sample_type AS sample_type_code,
       nullif(u_secondary_sample_type, '') AS secondary_sample_code,
       major.meaning AS sample_type, minor.meaning AS secondary_sample_type,
       concat(major.meaning, ' ', minor.meaning) AS full_sample_type_desc
FROM aliquot_user
JOIN phrases major ON major.code = u_sample_type
LEFT JOIN phrases minor ON minor.code = u_secondary_sample_type
WHERE NOT regexp_matches(major.meaning, '^(TISS|CELN|CSF|BLD)$|PENN')
  AND regexp_matches(minor.meaning, '^(Frozen Media|FFRZ|FFZM)$|^EDTA P|PENN') IS NOT TRUE
