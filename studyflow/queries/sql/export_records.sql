-- The records of all well-formed exports, each beside its header.
SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS line,
       generate_subscripts(lines[2:], 1)::INTEGER AS record_no
FROM parsed_exports
WHERE NOT malformed
