SELECT
    list_sort(list_distinct(tail.labels)) AS src_labels,
    rel_type,
    list_sort(list_distinct(head.labels)) AS dst_labels,
    count(*) AS edges
FROM movie_edges
JOIN movie_nodes tail ON tail.node_id = src
JOIN movie_nodes head ON head.node_id = dst
GROUP BY ALL
