WITH orphans (child_table, child_column, missing_value) AS (
    SELECT 'class_rows', 'sid', sid FROM class_rows ANTI JOIN students USING (sid)
    UNION ALL SELECT 'teaches', 'tid', tid FROM teaches ANTI JOIN instructors USING (tid)
    UNION ALL SELECT 'teaches', 'cno', cno FROM teaches ANTI JOIN class_rows USING (cno)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
