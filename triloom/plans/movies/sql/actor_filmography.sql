SELECT edge_id, src AS person_id, person.name, dst AS movie_id, movie.title, movie.released
FROM movie_edges
JOIN movie_nodes person ON person.node_id = src
JOIN movie_nodes movie ON movie.node_id = dst
WHERE rel_type = 'ACTED_IN' AND list_contains(person.labels, 'Person')
    AND person.name = 'Brannoc Teviller'
ORDER BY movie.released NULLS LAST
