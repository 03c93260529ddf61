SELECT row_number() OVER (ORDER BY sid NULLS FIRST, row_no) AS position, * FROM class_rows
