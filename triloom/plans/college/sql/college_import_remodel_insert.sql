WITH layouts (feed, width, first_column) AS (
    VALUES ('student', 5, 'sid'), ('class', 5, 'sid'), ('instructor', 3, 'tid'), ('teaches', 2, 'tid')
),
imported AS (
    SELECT feed, f
    FROM ({{split_lines}})
    JOIN layouts USING (feed)
    WHERE len(f) = width AND f[1] IS DISTINCT FROM first_column
),
remodelled AS (
    SELECT 'classes' AS table_name, variant[:1] AS key
    FROM (SELECT DISTINCT f[2:4] AS variant FROM imported WHERE feed = 'class')
    WHERE (variant[1] = 'GEN101' AND variant[2] = 'Ways of Reckoning (Old)') IS NOT TRUE
    UNION ALL SELECT 'takes', f[:2] FROM imported WHERE feed = 'class'
    UNION ALL SELECT 'students', f[:1] FROM imported WHERE feed = 'student'
    UNION ALL SELECT 'instructors', f[:1] FROM imported WHERE feed = 'instructor'
    UNION ALL SELECT 'teaches', f FROM imported WHERE feed = 'teaches'
),
inserted AS (
    SELECT DISTINCT 'teaches' AS table_name, [tid, cno] AS key
    FROM teaches
    SEMI JOIN remodelled person ON person.table_name = 'instructors' AND person.key[1] = tid
    SEMI JOIN remodelled class ON class.table_name = 'classes' AND class.key[1] = cno
    ANTI JOIN remodelled pair
        ON pair.table_name = 'teaches' AND pair.key[1] = tid AND pair.key[2] = cno
),
tallies AS (
    SELECT table_name, key, count(*) AS n FROM (FROM remodelled UNION ALL FROM inserted) GROUP BY ALL
),
tables (table_name, people) AS (
    VALUES
        ('classes', NULL),
        ('takes', 'students'),
        ('students', NULL),
        ('instructors', NULL),
        ('teaches', 'instructors')
),
counts AS (
    SELECT
        tables.table_name,
        coalesce(sum(t.n), 0)::BIGINT AS row_count,
        sum(if(t.n > 1 OR list_count(t.key) < len(t.key), t.n, 0))::BIGINT AS bad_key_rows,
        sum(if(t.key[1] IS NOT NULL AND person.n IS NULL, t.n, 0)) FILTER (people IS NOT NULL)
            AS unknown_people,
        sum(if(t.key[2] IS NOT NULL AND class.n IS NULL, t.n, 0)) FILTER (people IS NOT NULL)
            AS unknown_classes
    FROM tables
    LEFT JOIN tallies t USING (table_name)
    LEFT JOIN tallies person ON person.table_name = people AND person.key[1] = t.key[1]
    LEFT JOIN tallies class ON class.table_name = 'classes' AND class.key[1] = t.key[2]
    GROUP BY tables.table_name
)
SELECT
    table_name, row_count, bad_key_rows,
    unknown_people::BIGINT AS unknown_person_rows,
    unknown_classes::BIGINT AS unknown_class_rows,
    if(table_name = 'teaches', (SELECT count(*) FROM inserted), NULL) AS inserted_rows,
    if(
        table_name = 'teaches', (SELECT count(*) FROM teaches) - (SELECT count(*) FROM inserted), NULL
    ) AS refused_rows
FROM counts
