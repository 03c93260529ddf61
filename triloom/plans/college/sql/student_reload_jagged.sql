SELECT
    line_id, f[1] AS sid, f[2] AS fname, f[3] AS lname,
    CASE
        WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND f[4] NOT LIKE '0000%'
        THEN try_cast(f[4] AS DATE)
    END AS dob,
    f[5] AS status
FROM ({{split_lines}})
WHERE feed = 'student' AND NOT skipped AND len(f) <= 5 AND (f[4] IS NULL OR dob IS NOT NULL)
