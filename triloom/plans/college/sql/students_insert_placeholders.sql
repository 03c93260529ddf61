SELECT * FROM students
UNION ALL BY NAME
SELECT DISTINCT sid FROM class_rows ANTI JOIN students USING (sid) WHERE sid IS NOT NULL
