SELECT
    cno, cname, credits,
    count(*) AS row_count,
    max(row_no) AS last_row_no,
    count(*) OVER (PARTITION BY cno) AS variants
FROM class_rows
WHERE cno IS NOT NULL
GROUP BY cno, cname, credits
QUALIFY variants > 1
