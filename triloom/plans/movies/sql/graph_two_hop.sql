WITH walks AS ({{edge_walks}})
SELECT
    start.node_id AS start_id,
    one.edge_id AS first_edge_id,
    one.rel_type AS first_type,
    movie.node_id AS movie_id,
    movie.title,
    two.edge_id AS second_edge_id,
    two.rel_type AS second_type,
    person.node_id AS person_id,
    person.name
FROM movie_nodes start
JOIN walks one ON one.tail = start.node_id
JOIN movie_nodes movie ON movie.node_id = one.head
JOIN walks two ON two.tail = one.head AND two.edge_id <> one.edge_id
JOIN movie_nodes person ON person.node_id = two.head
WHERE start.name = 'Brannoc Teviller' AND list_contains(start.labels, 'Person')
    AND list_contains(movie.labels, 'Movie') AND list_contains(person.labels, 'Person')
