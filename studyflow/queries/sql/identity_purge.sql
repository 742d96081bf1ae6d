-- Each table's rows before and after the purge.
SELECT table_name, row_count AS rows_before, row_count AS rows_after FROM full_refresh
UNION ALL
SELECT 'ehb_link', count(*), NULL FROM link_table
