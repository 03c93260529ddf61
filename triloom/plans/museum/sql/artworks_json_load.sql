SELECT
    line_id, position,
    if(json_type(doc, 'Title') = 'VARCHAR', doc->>'Title', NULL) AS title,
    CASE json_type(doc, 'Artist')
        WHEN 'VARCHAR' THEN [doc->>'Artist']
        WHEN 'ARRAY' THEN [
            if(json_type(x) = 'VARCHAR', x->>'$', NULL) FOR x IN json_extract(doc, '$.Artist[*]')
        ]
    END AS artist,
    CASE
        WHEN json_type(doc, 'ConstituentID') LIKE '%INT'
            THEN nullif([try_cast(doc->>'ConstituentID' AS BIGINT)], [NULL])
        WHEN json_type(doc, 'ConstituentID') = 'ARRAY' THEN [
            if(json_type(x) LIKE '%INT', try_cast(x AS BIGINT), NULL)
            FOR x IN json_extract(doc, '$.ConstituentID[*]')
        ]
    END AS constituent_ids,
    if(json_type(doc, 'Classification') = 'VARCHAR', doc->>'Classification', NULL)
        AS classification,
    if(json_type(doc, 'Date') = 'VARCHAR', doc->>'Date', NULL) AS date_text,
    CASE
        WHEN json_type(doc, 'Height (cm)') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc->>'Height (cm)')::DOUBLE
    END AS height_cm
FROM ({{delivered_documents}})
WHERE feed = 'artworks'
