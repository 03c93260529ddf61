-- The distinct classes of each known instructor, described by each class's row loaded last.
WITH classes AS (
    SELECT cno, cname, credits FROM class_rows QUALIFY row_no = max(row_no) OVER (PARTITION BY cno)
)
SELECT DISTINCT tid, cno, cname, credits
FROM teaches
LEFT JOIN classes USING (cno)
WHERE cno IS NOT NULL AND tid <> 'tid' AND tid IN (SELECT tid FROM instructors)
