SELECT * FROM source_changes JOIN source_cursors USING (source) WHERE updated_at > cursor_at
