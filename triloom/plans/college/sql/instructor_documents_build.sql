WITH lists AS (
    SELECT tid, list(struct_pack(cno, cname, credits) ORDER BY cno) AS classes
    FROM ({{taught_classes}})
    GROUP BY tid
)
SELECT tid, instructor_name, dept, coalesce(classes, []) AS classes
FROM ({{latest_instructors}})
LEFT JOIN lists USING (tid)
