SELECT min(doc_id) AS first_doc_id, title, count(*) AS copies
FROM artworks
GROUP BY title, artist, constituent_ids, classification, date_text
HAVING count(*) > 1
