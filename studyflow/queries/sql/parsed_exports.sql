-- Each distinct export, split into lines of cells.
SELECT * EXCLUDE (body, content),
       NOT regexp_full_match(content, '(("([^"]|"")*"|[^",\n]*)[,\n])*')
       OR list_unique(list_transform(lines, lambda line: len(line))) > 1 AS malformed
FROM (
    SELECT *, replace(coalesce(body, ''), chr(13) || chr(10), chr(10)) || chr(10) AS content,
           list_transform(
               regexp_extract_all(content, '("[^"]*"|[^"\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
                   lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))
           ) AS lines
    FROM (SELECT DISTINCT * FROM form_exports)
)
