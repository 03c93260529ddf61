SELECT list_sort(list_distinct(labels)) AS label_set, count(*) AS nodes
FROM movie_nodes
GROUP BY label_set
