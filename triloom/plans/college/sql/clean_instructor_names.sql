SELECT
    row_no,
    tid,
    if(name LIKE '%,%', split_part(name, ',', 2), split_part(name, ' ', 1)) AS fname,
    if(name LIKE '%,%', split_part(name, ',', 1), split_part(name, ' ', 2)) AS lname,
    dept
FROM instructors
WHERE name LIKE '%,%' OR name LIKE '% %'
