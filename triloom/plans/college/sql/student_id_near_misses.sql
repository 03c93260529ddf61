SELECT
    unknown.sid,
    count(DISTINCT unknown.row_no) AS class_rows,
    min(students.sid) AS likely_sid,
    count(DISTINCT students.sid) AS candidates
FROM (SELECT * FROM class_rows ANTI JOIN students USING (sid)) unknown
JOIN students ON lower(trim(students.sid, ' ')) = lower(trim(unknown.sid, ' '))
GROUP BY unknown.sid
