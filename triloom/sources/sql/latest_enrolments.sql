-- The row that was loaded last for each pair of student and class.
SELECT * EXCLUDE (row_no)
FROM class_rows
WHERE sid <> 'sid' AND cno IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY sid, cno)
