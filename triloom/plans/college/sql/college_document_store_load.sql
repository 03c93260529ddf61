WITH keyed AS (
    SELECT *, f[:if(feed IN ('class', 'teaches'), 2, 1)] AS key
    FROM ({{valid_lines}})
    WHERE feed IN ('catalog', 'student', 'instructor', 'class', 'teaches')
),
winners AS (
    SELECT * FROM keyed
    WHERE list_count(key) = len(key)
    QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY written_at DESC, line_id DESC) = 1
),
children AS (
    SELECT 'student' AS feed, f[1] AS parent, f[2] AS cno, f[3] AS cname, ints[4] AS credits,
        f[5] AS grade
    FROM winners WHERE feed = 'class'
    UNION ALL
    SELECT 'instructor', link.f[1], link.f[2], class.f[2], class.ints[3], NULL
    FROM winners link
    LEFT JOIN winners class ON class.feed = 'catalog' AND class.f[1] = link.f[2]
    WHERE link.feed = 'teaches'
),
lists AS (
    SELECT feed, parent, list(struct_pack(cno, cname, credits, grade) ORDER BY cno) AS classes
    FROM children GROUP BY ALL
)
SELECT
    if(winners.feed = 'catalog', 'class', winners.feed) AS collection,
    f[1] AS doc_id,
    line_id,
    if(winners.feed = 'catalog', NULL, coalesce(classes, [])) AS classes
FROM winners
LEFT JOIN lists ON lists.feed = winners.feed AND lists.parent = f[1]
WHERE len(key) = 1
