SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
FROM documents
