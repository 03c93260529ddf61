-- Each instructor's row that was loaded last.
SELECT tid, name AS instructor_name, dept
FROM instructors
WHERE tid <> 'tid'
QUALIFY row_no = max(row_no) OVER (PARTITION BY tid)
