SELECT node_id, title, released
FROM movie_nodes
WHERE list_contains(labels, 'Movie') AND released BETWEEN 1990 AND 2000
ORDER BY released
