WITH lists AS (
    SELECT sid, list(struct_pack(cno, cname, credits, grade) ORDER BY cno) AS classes
    FROM ({{latest_enrolments}})
    GROUP BY sid
)
SELECT sid, fname, lname, dob, status, coalesce(classes, []) AS classes
FROM ({{latest_students}})
LEFT JOIN lists USING (sid)
