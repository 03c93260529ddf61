WITH arrived AS (
    SELECT DISTINCT f[1] AS sid, f[2] AS cno FROM ({{valid_lines}}) WHERE feed = 'class'
)
SELECT
    sid, cno,
    CASE
        WHEN NOT EXISTS (FROM students s WHERE s.sid = a.sid) THEN 'unknown_student'
        WHEN EXISTS (FROM class_rows c WHERE c.sid = a.sid AND c.cno = a.cno)
            THEN 'already_enrolled'
        ELSE 'new'
    END AS outcome
FROM arrived a
WHERE sid IS NOT NULL AND cno IS NOT NULL
