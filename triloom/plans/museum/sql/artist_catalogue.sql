WITH credits AS (
    SELECT DISTINCT doc_id, classification, unnest(constituent_ids) AS id FROM artworks
),
figures AS (
    SELECT
        own.id,
        count(DISTINCT doc_id) AS works,
        count(DISTINCT other.id) - 1 AS collaborators,
        list_sort(list_distinct(list(own.classification))) AS classifications
    FROM credits own
    JOIN credits other USING (doc_id)
    GROUP BY own.id
)
SELECT
    doc_id, constituent_id, display_name,
    coalesce(works, 0) AS works,
    coalesce(collaborators, 0) AS collaborators,
    coalesce(classifications, []) AS classifications
FROM artists
LEFT JOIN figures ON id = constituent_id
