-- Each way of walking an edge that has both its ends; a self-loop has one.
WITH whole AS (
    SELECT * FROM movie_edges
    WHERE src IN (SELECT node_id FROM movie_nodes) AND dst IN (SELECT node_id FROM movie_nodes)
)
SELECT edge_id, src AS tail, dst AS head, rel_type, roles FROM whole
UNION ALL
SELECT edge_id, dst, src, rel_type, roles FROM whole WHERE src <> dst
