-- The landing lines with their CSV fields as the list f, which is null if the quoting is bad.
SELECT
    *,
    line_no = 1 OR line = '' AS skipped,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
        nullif(if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
        FOR piece IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
    ] END AS f
FROM landing_lines
WHERE feed NOT IN ('artists', 'artworks')
