WITH docs AS (
    SELECT doc_id, display_name, nationality = 'American' AS american FROM artists
    UNION ALL VALUES (NULL, 'Unidentified maker', true), (NULL, 'Velmira Oskandry', true)
),
marked AS (
    SELECT
        american,
        (display_name = 'Unidentified maker') IS TRUE AS unknown,
        (display_name = 'Velmira Oskandry') IS TRUE AS featured,
        row_number() OVER (PARTITION BY display_name ORDER BY doc_id NULLS LAST) = 1 AS first
    FROM docs
)
SELECT
    1 AS step, 2 AS affected_docs, count(*) AS total_docs,
    count(*) FILTER (american) AS american_docs
FROM marked
UNION ALL
SELECT 2, 1, count(*), count(*) FILTER (american AND NOT (unknown AND first)) FROM marked
UNION ALL
SELECT
    3, count(*) FILTER (featured), count(*),
    count(*) FILTER (american AND NOT (unknown AND first))
FROM marked
UNION ALL
SELECT
    4, count(*) FILTER (unknown), count(*) FILTER (NOT unknown),
    count(*) FILTER (american AND NOT unknown)
FROM marked
UNION ALL
SELECT
    5, count(*) FILTER (featured), count(*) FILTER (NOT unknown AND NOT featured),
    count(*) FILTER (american AND NOT unknown AND NOT featured)
FROM marked
