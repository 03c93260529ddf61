WITH credits AS (
    SELECT edge_id, src, dst, name
    FROM movie_edges
    JOIN movie_nodes ON node_id = src
    WHERE rel_type = 'ACTED_IN' AND list_contains(labels, 'Person')
)
SELECT
    own.edge_id,
    other.edge_id AS coactor_edge_id,
    own.src AS person_id,
    other.src AS coactor_id,
    other.name AS coactor,
    own.dst AS movie_id,
    title
FROM credits own
JOIN credits other ON other.dst = own.dst AND other.edge_id <> own.edge_id
JOIN movie_nodes ON node_id = own.dst
WHERE own.name = 'Brannoc Teviller'
ORDER BY coactor NULLS LAST
