WITH delivered AS (
    SELECT line_id, f[1] AS tid, f[2] AS cno, min(line_id) OVER (PARTITION BY f) AS first_line
    FROM ({{valid_lines}})
    WHERE feed = 'teaches'
)
SELECT
    line_id, tid, cno,
    CASE
        WHEN tid IS NULL OR cno IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM instructors i WHERE i.tid = d.tid) THEN 'unknown_instructor'
        WHEN line_id > first_line OR EXISTS (FROM teaches t WHERE t.tid = d.tid AND t.cno = d.cno)
            THEN 'duplicate_key'
        ELSE 'inserted'
    END AS outcome
FROM delivered d
