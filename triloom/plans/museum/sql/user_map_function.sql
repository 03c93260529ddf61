SELECT
    doc_id,
    date_text,
    [run FOR run IN regexp_extract_all(date_text, '[0-9]+') IF len(run) = 4][1]::INT AS year
FROM artworks
