WITH cells (determinant, dependent, key, value) AS (
    SELECT 'cno', 'cname', [cno], cname FROM class_rows
    UNION ALL SELECT 'cno', 'credits', [cno], credits::VARCHAR FROM class_rows
    UNION ALL SELECT 'sid, cno', 'grade', [sid, cno], grade FROM class_rows
),
tallies AS (
    SELECT
        determinant, dependent,
        count(*) AS uses,
        row_number() OVER (PARTITION BY dependent, key ORDER BY count(*) DESC) AS place
    FROM cells
    WHERE list_count(key) = len(key)
    GROUP BY determinant, dependent, key, value
)
SELECT
    determinant, dependent,
    count(*) FILTER (place = 1) AS key_count,
    count(*) FILTER (place = 2) AS conflicting_keys,
    sum(if(place > 1, uses, 0))::BIGINT AS outvoted_rows
FROM (VALUES ('cno', 'cname'), ('cno', 'credits'), ('sid, cno', 'grade')) t (determinant, dependent)
LEFT JOIN tallies USING (determinant, dependent)
GROUP BY determinant, dependent
