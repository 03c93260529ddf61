-- Each document's words.
SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words FROM documents
