WITH split AS (
    SELECT *, name LIKE '%,%' AS last_first, string_split(name, if(last_first, ',', ' ')) AS pieces
    FROM instructors
)
SELECT
    row_no, tid, name,
    pieces[if(last_first, 2, 1)] AS fname,
    pieces[if(last_first, 1, 2)] AS lname,
    CASE
        WHEN '' IN (fname, lname) THEN 'empty_part'
        WHEN len(pieces) > 2 THEN 'pieces_dropped'
        WHEN fname <> trim(fname, ' ') OR lname <> trim(lname, ' ') THEN 'padded_part'
    END AS problem
FROM split
WHERE len(pieces) > 1 AND problem IS NOT NULL
