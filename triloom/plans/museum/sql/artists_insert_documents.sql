SELECT
    doc_id AS origin_id, 0 AS position, constituent_id, display_name, nationality, begin_date,
    NULL::VARCHAR AS residence
FROM artists
UNION ALL
SELECT line_id, position, constituent_id, display_name, nationality, begin_date, residence
FROM ({{delivered_artists}})
