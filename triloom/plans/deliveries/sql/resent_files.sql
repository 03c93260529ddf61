WITH files AS (
    SELECT
        feed, file_name,
        list((line_no, line) ORDER BY line_no, line) AS content,
        min(landed_at) AS landed_at
    FROM landing_lines
    GROUP BY feed, file_name
)
SELECT
    feed, file_name,
    first(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name)
        AS original_file,
    len(content) AS line_count
FROM files
QUALIFY file_name <> original_file
