WITH RECURSIVE walks AS ({{edge_walks}}),
found (node_id, hops) USING KEY (node_id) AS (
    SELECT node_id, 0
    FROM movie_nodes
    WHERE name = 'Brannoc Teviller' AND list_contains(labels, 'Person')
    UNION ALL
    SELECT DISTINCT head, hops + 1
    FROM found
    JOIN walks ON tail = node_id
    WHERE head NOT IN (SELECT node_id FROM recurring.found)
)
SELECT node_id, hops FROM movie_nodes LEFT JOIN found USING (node_id)
