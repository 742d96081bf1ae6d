-- Missing values, variety and length of every staged column.
SELECT form_name, column_name, sum(n)::BIGINT AS records,
       coalesce(sum(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS filled,
       count(cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (
    SELECT form_name, column_name, cells[column_no] AS cell, count(export_id) AS n
    FROM staged_columns LEFT JOIN form_tables USING (form_name)
    GROUP BY ALL
)
GROUP BY ALL
