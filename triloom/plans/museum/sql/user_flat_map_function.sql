WITH titles AS (
    SELECT doc_id, regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words FROM artworks
)
SELECT doc_id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word FROM titles
