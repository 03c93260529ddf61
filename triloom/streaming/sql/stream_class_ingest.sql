SELECT line_id, f[1] AS sid, f[2] AS cno, f[3] AS cname, ints[4] AS credits, f[5] AS grade
FROM ({{valid_lines}})
WHERE feed = 'class' AND f[4] IS NOT NULL
