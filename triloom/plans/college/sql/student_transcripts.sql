WITH scale (grade, points) AS (
    VALUES
        ('A', 4.0), ('A-', 3.7), ('B+', 3.3), ('B', 3.0), ('B-', 2.7),
        ('C+', 2.3), ('C', 2.0), ('C-', 1.7), ('D', 1.0), ('F', 0.0)
),
enrolments AS (
    SELECT sid, cno, points, if(points IS NOT NULL AND credits > 0, credits, NULL) AS weight
    FROM ({{latest_enrolments}})
    LEFT JOIN scale USING (grade)
)
SELECT
    sid,
    count(cno) AS classes,
    try_cast(coalesce(sum(weight), 0) AS BIGINT) AS graded_credits,
    sum(points::DOUBLE * weight) / sum(weight) AS gpa
FROM ({{latest_students}})
LEFT JOIN enrolments USING (sid)
GROUP BY sid
