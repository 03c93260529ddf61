SELECT
    students.row_no AS student_row_no,
    class_rows.row_no AS class_row_no,
    sid, fname, lname, cno, cname, credits, grade
FROM students
JOIN class_rows USING (sid)
WHERE sid <> 'sid'
