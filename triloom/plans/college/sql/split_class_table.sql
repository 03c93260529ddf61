WITH variants AS (
    SELECT cno, cname, credits, count(*) AS uses
    FROM class_rows
    WHERE credits IS NOT NULL
    GROUP BY ALL
)
SELECT 'takes' AS target, row_no, sid, cno, grade, NULL::VARCHAR AS cname, NULL::BIGINT AS credits
FROM class_rows
WHERE class_rows.credits IS NOT NULL AND sid IS NOT NULL
UNION ALL
SELECT 'classes', NULL, NULL, cno, NULL, cname, credits
FROM variants
QUALIFY row_number() OVER (
    PARTITION BY cno ORDER BY uses DESC, cname DESC NULLS LAST, credits DESC
) = 1
