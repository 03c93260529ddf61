SELECT
    row_number() OVER (ORDER BY released NULLS LAST, node_id)::INT AS position,
    node_id, title, released
FROM movie_nodes
WHERE list_contains(labels, 'Movie')
QUALIFY position <= 10
