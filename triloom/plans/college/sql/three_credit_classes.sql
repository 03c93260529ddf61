SELECT 'student' AS parent_collection, sid AS parent_id, cno, cname, credits, grade
FROM ({{latest_enrolments}})
WHERE credits = 3 AND sid IN (SELECT sid FROM students)
UNION ALL
SELECT 'instructor', tid, cno, cname, credits, NULL FROM ({{taught_classes}}) WHERE credits = 3
