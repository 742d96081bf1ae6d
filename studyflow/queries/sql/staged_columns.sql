-- The columns of the forms that get a table: of projects that share a name, the last one's.
SELECT * FROM form_schemas QUALIFY project = max(project) OVER (PARTITION BY form_name)
