-- The subjects with one birth date and nearly one name. DuckDB counts edits in bytes, so each pair
-- of names is first rewritten with one ASCII character per distinct code point.
WITH people AS (
    SELECT DISTINCT subject_id, dob, string_split(lower(first_name || ' ' || last_name), '') AS name
    FROM sightings SEMI JOIN protocol_sources_scan USING (source_id)
    WHERE age = 1 AND first_name <> '' AND last_name <> ''
      AND regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND try_cast(dob AS DATE) >= DATE '0001-01-01'
), pairs AS (
    SELECT a.subject_id AS subject_a, b.subject_id AS subject_b, a.name || b.name AS letters,
           list_transform([a.name, b.name], lambda spelling: array_to_string(
               list_transform(spelling, lambda c: chr(list_position(list_distinct(letters), c))), ''
           )) AS names
    FROM people a JOIN people b ON a.dob = b.dob AND a.subject_id < b.subject_id
)
SELECT subject_a, subject_b, min(levenshtein(names[1], names[2]))::INTEGER AS edits
FROM pairs
GROUP BY ALL
HAVING edits <= 2
