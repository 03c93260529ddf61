SELECT edge_id, tail AS movie_id, movie.title, head AS person_id, person.name, rel_type, roles
FROM ({{edge_walks}})
JOIN movie_nodes movie ON movie.node_id = tail
JOIN movie_nodes person ON person.node_id = head
WHERE list_contains(movie.labels, 'Movie') AND list_contains(person.labels, 'Person')
