WITH classes AS (
    SELECT cno, cname, credits
    FROM class_rows
    WHERE sid IS DISTINCT FROM 'sid'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY cno)
),
links AS (
    SELECT 'takes' AS link_table, sid AS person_id, cno, grade
    FROM ({{latest_enrolments}})
    WHERE sid IN (SELECT sid FROM students)
    UNION ALL
    SELECT 'teaches', tid, cno, NULL FROM ({{taught_classes}})
)
SELECT link_table, person_id, cno, cname, credits, grade FROM links JOIN classes USING (cno)
