-- Each student's row that was loaded last.
SELECT * EXCLUDE (row_no)
FROM students
WHERE sid <> 'sid'
QUALIFY row_no = max(row_no) OVER (PARTITION BY sid)
