-- The objects in the files that are valid JSON arrays, each with its place in the array.
WITH files AS (
    SELECT feed, line_id, written_at, json_extract(try_cast(line AS JSON), '$[*]') AS elements
    FROM landing_lines
    WHERE feed IN ('artists', 'artworks')
),
elements AS (
    SELECT
        feed, line_id, written_at,
        generate_subscripts(elements, 1)::INT AS position,
        unnest(elements) AS doc
    FROM files
)
SELECT * FROM elements WHERE json_type(doc) = 'OBJECT'
