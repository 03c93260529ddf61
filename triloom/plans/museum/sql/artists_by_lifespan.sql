SELECT doc_id, display_name, nationality, begin_date, end_date
FROM artists
WHERE begin_date BETWEEN 1700 AND 1800 AND end_date BETWEEN 1800 AND 1900
