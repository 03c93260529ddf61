WITH loaded AS ({{valid_lines}}),
typed AS (SELECT f[4] AS dob FROM loaded WHERE feed = 'student'),
repaired AS ({{repaired_birth_dates}}),
names AS (
    SELECT coalesce(regexp_matches(f[2], '[, ]'), false) AS ok FROM loaded WHERE feed = 'instructor'
),
wide AS (SELECT f[1] AS sid, f[2] AS cno, f[4] IS NOT NULL AS ok FROM loaded WHERE feed = 'class')
SELECT
    'student' AS table_name,
    count(*) AS source_rows,
    count(*) - (SELECT count(*) FROM repaired) AS rejected_rows,
    (SELECT count(*) FROM repaired) AS written_rows
FROM typed
UNION ALL
SELECT 'instructor', count(*), count(*) FILTER (NOT ok), count(*) FILTER (ok) FROM names
UNION ALL
SELECT 'takes', count(*), count(*) FILTER (NOT ok), count(sid) FILTER (ok) FROM wide
UNION ALL
SELECT 'classes', count(*), count(*) FILTER (NOT ok), count(DISTINCT [cno]) FILTER (ok) FROM wide
UNION ALL
SELECT 'teaches', count(*), 0, count(*) FROM loaded WHERE feed = 'teaches'
