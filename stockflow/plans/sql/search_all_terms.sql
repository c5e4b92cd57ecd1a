-- Documents containing both terms of 'attion eriner', ignoring case.
SELECT doc_id, source FROM documents
WHERE contains(lower(COALESCE(source, '') || chr(10) || COALESCE(text, '')), 'attion') AND contains(lower(COALESCE(source, '') || chr(10) || COALESCE(text, '')), 'eriner')
