SELECT edge_id, dst AS movie_id, movie.title, src AS director_id, director.name AS director_name
FROM movie_edges
JOIN movie_nodes director ON director.node_id = src
JOIN movie_nodes movie ON movie.node_id = dst
WHERE rel_type = 'DIRECTED' AND movie.title IS NOT NULL
