-- Documents containing any term of 'thtion eriner zzqx', ignoring case.
SELECT doc_id, source FROM documents
WHERE contains(lower(COALESCE(source, '') || chr(10) || COALESCE(text, '')), 'thtion') OR contains(lower(COALESCE(source, '') || chr(10) || COALESCE(text, '')), 'eriner') OR contains(lower(COALESCE(source, '') || chr(10) || COALESCE(text, '')), 'zzqx')
