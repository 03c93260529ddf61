WITH wide AS (SELECT * FROM class_rows WHERE sid IS DISTINCT FROM 'sid'),
keyed AS (
    SELECT 'classes' AS table_name, [cno] AS key
    FROM (SELECT DISTINCT cno, cname, credits FROM wide)
    WHERE (cno = 'GEN101' AND cname = 'Ways of Reckoning (Old)') IS NOT TRUE
    UNION ALL SELECT 'takes', [sid, cno] FROM wide
    UNION ALL SELECT 'students', [sid] FROM students WHERE sid IS DISTINCT FROM 'sid'
    UNION ALL SELECT 'instructors', [tid] FROM instructors WHERE tid IS DISTINCT FROM 'tid'
    UNION ALL SELECT 'teaches', [tid, cno] FROM teaches WHERE tid IS DISTINCT FROM 'tid'
),
tallies AS (SELECT table_name, key, count(*) AS n FROM keyed GROUP BY ALL),
tables (table_name, people) AS (
    VALUES
        ('classes', NULL),
        ('takes', 'students'),
        ('students', NULL),
        ('instructors', NULL),
        ('teaches', 'instructors')
)
SELECT
    tables.table_name,
    coalesce(sum(t.n), 0)::BIGINT AS row_count,
    sum(if(t.n > 1 OR list_count(t.key) < len(t.key), t.n, 0))::BIGINT AS bad_key_rows,
    (sum(if(t.key[1] IS NOT NULL AND person.n IS NULL, t.n, 0)) FILTER (people IS NOT NULL))::BIGINT
        AS unknown_person_rows,
    (sum(if(t.key[2] IS NOT NULL AND class.n IS NULL, t.n, 0)) FILTER (people IS NOT NULL))::BIGINT
        AS unknown_class_rows
FROM tables
LEFT JOIN tallies t USING (table_name)
LEFT JOIN tallies person ON person.table_name = people AND person.key[1] = t.key[1]
LEFT JOIN tallies class ON class.table_name = 'classes' AND class.key[1] = t.key[2]
GROUP BY tables.table_name
