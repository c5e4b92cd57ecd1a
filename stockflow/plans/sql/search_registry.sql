-- Registry rows of documents whose text contains 'Eriner' (case-sensitive).
SELECT doc_id, source, lang, n_chars FROM documents WHERE contains(COALESCE(text, ''), 'Eriner')
