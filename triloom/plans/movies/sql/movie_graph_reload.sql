WITH judged AS (
    SELECT rel_type, edge_id IN (SELECT edge_id FROM ({{edge_walks}})) AS loads FROM movie_edges
)
SELECT
    'edge' AS element, rel_type,
    count(*) FILTER (loads) AS loaded_rows,
    count(*) FILTER (NOT loads) AS rejected_rows
FROM judged
GROUP BY rel_type
UNION ALL
SELECT 'node', NULL, count(*), 0 FROM movie_nodes
