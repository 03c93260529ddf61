WITH stored AS (SELECT sid, [sid, fname, lname, dob, status] AS old FROM ({{latest_students}})),
delivered AS (
    SELECT f[1] AS sid, f AS new
    FROM ({{valid_lines}})
    WHERE feed = 'student' AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY written_at DESC, line_id DESC) = 1
),
merged AS (SELECT *, coalesce(new, old) AS f FROM stored FULL JOIN delivered USING (sid))
SELECT
    sid, f[2] AS fname, f[3] AS lname, f[4] AS dob, f[5] AS status,
    CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'kept'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM merged
