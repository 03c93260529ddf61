SELECT doc_id, artist, title, classification, date_text
FROM artworks
WHERE list_contains(constituent_ids, 71)
