SELECT doc_id, gender, display_name
FROM artists
WHERE gender IN ('Male', 'Female') OR gender IS NULL
