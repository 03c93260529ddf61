SELECT
    f[1] AS tid,
    if(f[2] LIKE '%,%', split_part(f[2], ',', 2), split_part(f[2], ' ', 1)) AS fname,
    if(f[2] LIKE '%,%', split_part(f[2], ',', 1), split_part(f[2], ' ', 2)) AS lname,
    f[3] AS dept,
    line_id
FROM ({{valid_lines}})
WHERE feed = 'instructor' AND f[1] IS NOT NULL AND regexp_matches(f[2], '[, ]')
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY written_at DESC, line_id DESC) = 1
