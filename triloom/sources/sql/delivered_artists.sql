-- The delivered artist documents with the fields that have the expected JSON type.
SELECT
    line_id, written_at, position,
    if(json_type(doc, 'ConstituentID') LIKE '%INT', try_cast(doc->>'ConstituentID' AS BIGINT), NULL)
        AS constituent_id,
    if(json_type(doc, 'DisplayName') = 'VARCHAR', doc->>'DisplayName', NULL) AS display_name,
    if(json_type(doc, 'ArtistBio') = 'VARCHAR', doc->>'ArtistBio', NULL) AS artist_bio,
    if(json_type(doc, 'Nationality') = 'VARCHAR', doc->>'Nationality', NULL) AS nationality,
    if(json_type(doc, 'Gender') = 'VARCHAR', doc->>'Gender', NULL) AS gender,
    if(json_type(doc, 'BeginDate') LIKE '%INT', try_cast(doc->>'BeginDate' AS BIGINT), NULL)
        AS begin_date,
    if(json_type(doc, 'EndDate') LIKE '%INT', try_cast(doc->>'EndDate' AS BIGINT), NULL)
        AS end_date,
    if(json_type(doc, 'Wiki QID') = 'VARCHAR', doc->>'Wiki QID', NULL) AS wiki_qid,
    if(json_type(doc, 'ULAN') = 'VARCHAR', doc->>'ULAN', NULL) AS ulan,
    if(json_type(doc, 'Residence') = 'VARCHAR', doc->>'Residence', NULL) AS residence
FROM ({{delivered_documents}})
WHERE feed = 'artists'
