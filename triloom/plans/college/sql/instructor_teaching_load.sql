SELECT
    tid, dept,
    count(DISTINCT cno) AS classes,
    count(sid) AS enrolments,
    count(DISTINCT sid) AS distinct_students
FROM ({{latest_instructors}})
LEFT JOIN (SELECT DISTINCT tid, cno FROM teaches) USING (tid)
LEFT JOIN (SELECT DISTINCT sid, cno FROM class_rows) USING (cno)
GROUP BY tid, dept
