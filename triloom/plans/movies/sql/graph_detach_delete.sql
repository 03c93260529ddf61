WITH removed AS (
    SELECT node_id FROM movie_nodes WHERE list_contains(labels, 'Movie') AND released < 1990
)
SELECT 'node' AS element, node_id AS id, NULL::BIGINT AS src, NULL::BIGINT AS dst
FROM movie_nodes
WHERE node_id NOT IN (FROM removed)
UNION ALL
SELECT 'edge', edge_id, src, dst
FROM movie_edges
WHERE src NOT IN (FROM removed) AND dst NOT IN (FROM removed)
