WITH RECURSIVE walks AS ({{edge_walks}}),
trails (node_id, used) AS (
    SELECT node_id, []::BIGINT[]
    FROM movie_nodes
    WHERE name = 'Brannoc Teviller' AND list_contains(labels, 'Person')
    UNION ALL
    SELECT head, list_append(used, edge_id)
    FROM trails
    JOIN walks ON tail = node_id
    WHERE len(used) < 4 AND NOT list_contains(used, edge_id)
)
SELECT node_id, name, title
FROM movie_nodes
WHERE node_id IN (SELECT node_id FROM trails WHERE len(used) > 0)
