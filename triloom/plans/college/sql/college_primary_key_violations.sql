WITH keyed AS (
    SELECT 'students' AS table_name, [sid] AS key FROM students
    UNION ALL SELECT 'instructors', [tid] FROM instructors
    UNION ALL SELECT 'class_rows', [sid, cno] FROM class_rows
    UNION ALL SELECT 'teaches', [tid, cno] FROM teaches
)
SELECT
    table_name, key[1] AS person_id, key[2] AS cno, count(*) AS row_count,
    if(list_count(key) < len(key), 'null_key', 'duplicate_key') AS reason
FROM keyed
GROUP BY table_name, key
HAVING count(*) > 1 OR list_count(key) < len(key)
