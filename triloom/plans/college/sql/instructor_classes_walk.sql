SELECT tid, instructor_name, dept, cno, cname, credits
FROM ({{latest_instructors}})
LEFT JOIN ({{taught_classes}}) USING (tid)
