SELECT source, coalesce(@time(cursor_text), TIMESTAMP '1970-01-01') AS cursor_at
FROM (VALUES ('loans'), ('payments'), ('calls'), ('messages'), ('crm')) AS sources(source)
LEFT JOIN etl_cursors USING (source)
