WITH layouts (feed, width, first_column, key_width) AS (
    VALUES
        ('student', 5, 'sid', 1),
        ('class', 5, 'sid', NULL),
        ('instructor', 3, 'tid', 1),
        ('teaches', 2, 'tid', 2)
),
imported AS (
    SELECT feed, f[1] AS person, f[:key_width] AS key, f[1] IS DISTINCT FROM first_column AS stays
    FROM ({{split_lines}})
    JOIN layouts USING (feed)
    WHERE len(f) = width
),
judged AS (
    SELECT
        feed,
        stays,
        list_count(key) < len(key) OR count(*) OVER (PARTITION BY feed, key) > 1 AS bad_key,
        person NOT IN (
            SELECT person FROM imported WHERE feed = 'instructor' AND stays AND person IS NOT NULL
        ) AND person IS NOT NULL AS orphan
    FROM imported
)
SELECT
    feed,
    count(stays) AS imported_rows,
    count(*) FILTER (NOT stays) AS header_rows,
    count(*) FILTER (stays) AS final_rows,
    if(feed <> 'class', count(*) FILTER (stays AND bad_key), NULL) AS bad_key_rows,
    if(feed = 'teaches', count(*) FILTER (stays AND orphan), NULL) AS orphan_rows
FROM layouts
LEFT JOIN judged USING (feed)
GROUP BY feed
