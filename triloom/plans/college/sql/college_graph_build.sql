SELECT 'Student:' || sid AS src, 'Class:' || cno AS dst, 'TAKES' AS rel_type, grade
FROM ({{latest_enrolments}})
WHERE sid IN (SELECT sid FROM students)
UNION ALL
SELECT 'Instructor:' || tid, 'Class:' || cno, 'TEACHES', NULL
FROM ({{taught_classes}})
WHERE cno IN (SELECT cno FROM class_rows WHERE sid IS DISTINCT FROM 'sid')
