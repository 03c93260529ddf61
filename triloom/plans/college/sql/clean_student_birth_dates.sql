WITH typed AS (SELECT * FROM students)
SELECT * FROM ({{repaired_birth_dates}})
