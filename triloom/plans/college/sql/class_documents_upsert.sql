SELECT f[1] AS cno, f[2] AS cname, ints[3] AS credits, line_id
FROM ({{valid_lines}})
WHERE feed = 'catalog' AND f[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY written_at DESC, line_id DESC) = 1
