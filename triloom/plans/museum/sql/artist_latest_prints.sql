SELECT
    row_number() OVER (ORDER BY date_text DESC NULLS LAST, doc_id)::INT AS position,
    doc_id, constituent_ids, classification, title, date_text
FROM artworks
WHERE list_contains(constituent_ids, 71) AND classification = 'Print'
QUALIFY position <= 3
